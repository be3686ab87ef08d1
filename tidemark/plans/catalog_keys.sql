-- primary and unique keys of real tables column by column
WITH k AS (
    SELECT c.*, generate_subscripts(c.column_names, 1) AS pos, unnest(c.column_names) AS column_name
    FROM dict_constraints c
    WHERE c.constraint_type IN ('P', 'U') AND status = 'ENABLED' AND validated = 'VALIDATED' AND owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL')
      AND EXISTS (SELECT 1 FROM dict_tables t WHERE t.source_id = c.source_id AND t.owner = c.owner
                  AND t.table_name = c.table_name AND t.temporary = 'N' AND t.secondary = 'N' AND t.nested = 'NO' AND t.dropped = 'NO'
                  AND coalesce(t.mview_kind <> 'MVIEW', true))
)
SELECT k.source_id, k.owner AS schema, k.table_name, k.constraint_name, k.deferrable = 'DEFERRABLE' AS "deferrable",
    k.deferred = 'DEFERRED' AS "deferred", k.column_name, CAST(k.pos AS INT) AS position,
    k.constraint_type = 'P' AS is_primary
FROM k
