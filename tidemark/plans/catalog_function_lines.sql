-- lines of stand-alone functions and procedures
SELECT source_id, owner AS schema, name AS function_name, type = 'PROCEDURE' AS is_procedure,
    line AS line_number, text AS line
FROM dict_source WHERE type IN ('FUNCTION', 'PROCEDURE') AND owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL')
