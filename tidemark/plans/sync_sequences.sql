-- migrated sequences set to the source's last value
WITH t AS (
    SELECT source_id, CASE WHEN upper(schema) = schema THEN lower(schema) ELSE schema END AS schema, CASE WHEN upper(sequence_name) = sequence_name THEN lower(sequence_name) ELSE sequence_name END AS sequence_name,
        max(last_value) AS own
    FROM (SELECT source_id, sequence_owner AS schema, sequence_name, min_value, max_value, increment_by,
    cycle_flag = 'Y' AS cyclical, cache_size, last_number AS last_value
FROM dict_sequences WHERE sequence_owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL')) GROUP BY ALL
), s AS (
    SELECT source_id, CASE WHEN upper(sequence_owner) = sequence_owner THEN lower(sequence_owner) ELSE sequence_owner END AS schema, CASE WHEN upper(sequence_name) = sequence_name THEN lower(sequence_name) ELSE sequence_name END AS sequence_name,
        max(last_number) AS src
    FROM dict_sequences GROUP BY ALL
)
SELECT t.source_id, t.schema, t.sequence_name, CAST(coalesce(s.src, t.own) AS DECIMAL(28,0)) AS last_value
FROM t LEFT JOIN s USING (source_id, schema, sequence_name)
