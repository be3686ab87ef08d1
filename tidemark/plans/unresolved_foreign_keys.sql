-- enabled, validated foreign keys whose referenced key is missing or has another column count
WITH ref AS (
    SELECT source_id, owner, constraint_name, any_value(len(column_names)) AS ref_cols
    FROM dict_constraints GROUP BY source_id, owner, constraint_name
)
SELECT fk.source_id, fk.owner AS schema, fk.table_name, fk.constraint_name, fk.r_owner, fk.r_constraint_name,
    CASE WHEN ref.ref_cols IS NULL THEN 'missing referenced key' ELSE 'column count differs' END AS reason
FROM dict_constraints fk
LEFT JOIN ref ON ref.source_id = fk.source_id AND ref.owner = fk.r_owner AND ref.constraint_name = fk.r_constraint_name
WHERE fk.constraint_type = 'R' AND fk.status = 'ENABLED' AND fk.validated = 'VALIDATED' AND fk.owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL')
  AND (ref.ref_cols IS NULL OR ref.ref_cols <> len(fk.column_names))
