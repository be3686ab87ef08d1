-- catalog columns with their comment
WITH objs AS (
    (SELECT source_id, owner, table_name FROM dict_tables WHERE owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL') AND temporary = 'N' AND secondary = 'N' AND nested = 'NO' AND dropped = 'NO'
     UNION
     SELECT DISTINCT source_id, owner, name FROM dict_source WHERE type = 'VIEW' AND owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL'))
    EXCEPT
    SELECT source_id, owner, table_name FROM dict_tables WHERE mview_kind IN ('MVIEW', 'MVIEW LOG')
), cols AS (
    SELECT c.* FROM dict_columns c SEMI JOIN objs o USING (source_id, owner, table_name)
)
SELECT source_id, owner AS schema, table_name, column_name, comments AS comment FROM cols
