-- foreign keys column by column, paired with the referenced column
WITH fk AS (
    SELECT *, generate_subscripts(column_names, 1) AS pos, unnest(column_names) AS column_name
    FROM dict_constraints WHERE constraint_type = 'R' AND status = 'ENABLED' AND validated = 'VALIDATED' AND owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL')
), ref AS (
    SELECT source_id, owner, constraint_name, table_name, generate_subscripts(column_names, 1) AS pos,
        unnest(column_names) AS remote_column
    FROM dict_constraints
)
SELECT fk.source_id, fk.owner AS schema, fk.table_name, fk.constraint_name,
    fk.deferrable = 'DEFERRABLE' AS deferrable, fk.deferred = 'DEFERRED' AS deferred, fk.delete_rule,
    fk.column_name, CAST(fk.pos AS INT) AS position, ref.owner AS remote_schema, ref.table_name AS remote_table,
    ref.remote_column
FROM fk JOIN ref ON ref.source_id = fk.source_id AND ref.owner = fk.r_owner
    AND ref.constraint_name = fk.r_constraint_name AND ref.pos = fk.pos
