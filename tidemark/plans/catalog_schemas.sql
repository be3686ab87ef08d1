-- user schemas owning anything
SELECT DISTINCT source_id, owner AS schema FROM (SELECT source_id, owner FROM dict_tables UNION SELECT source_id, owner FROM dict_source UNION SELECT source_id, owner FROM dict_segments
    UNION SELECT source_id, owner FROM dict_constraints UNION SELECT source_id, sequence_owner FROM dict_sequences
    UNION SELECT source_id, table_owner FROM dict_partitions) WHERE owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL')
