-- effort of copying table data
SELECT source_id, schema, 'data_migration' AS task_type, CAST(content AS BIGINT) AS task_content, 'bytes' AS task_unit,
    CAST(ceil(content / 26843545600) AS INT) AS migration_hours
FROM (SELECT s.source_id, s.schema, sum(s.bytes) AS content FROM (SELECT source_id, owner AS schema, segment_name, segment_type, bytes FROM dict_segments WHERE owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL')) s
    JOIN (SELECT source_id, owner AS schema, table_name FROM dict_tables WHERE owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL') AND temporary = 'N' AND secondary = 'N' AND nested = 'NO' AND dropped = 'NO' AND coalesce(mview_kind <> 'MVIEW', true) AND coalesce(mview_kind <> 'MVIEW LOG', true)) t ON t.source_id = s.source_id AND t.schema = s.schema AND t.table_name = s.segment_name
    WHERE s.segment_type = 'TABLE' GROUP BY ALL)
