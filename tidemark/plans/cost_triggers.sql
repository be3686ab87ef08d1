-- effort of porting triggers
SELECT source_id, schema, 'triggers' AS task_type, CAST(content AS BIGINT) AS task_content, 'characters' AS task_unit,
    CAST(ceil(content / 512) AS INT) AS migration_hours
FROM (SELECT source_id, schema, coalesce(sum(octet_length(encode(trigger_body))), 0) AS content FROM (SELECT source_id, owner AS schema, name AS trigger_name,
    coalesce(string_agg(text, '' ORDER BY line), '') AS trigger_body
FROM dict_source WHERE type IN ('TRIGGER') AND owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL')
GROUP BY ALL) GROUP BY source_id, schema)
