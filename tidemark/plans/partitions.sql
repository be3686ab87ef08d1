-- partitions by key and bounds
WITH cat AS (
    SELECT source_id, schema, table_name, partition_name, type, position, values, string_agg(column_name, ', ' ORDER BY column_position) AS key,
        count(column_name) AS ncols
    FROM (SELECT DISTINCT source_id, table_owner AS schema, table_name, partition_name,
    unnest(partition_key) AS column_name, CAST(generate_subscripts(partition_key, 1) AS INT) AS column_position,
    partitioning_type AS type, partition_position AS position, high_value AS values
FROM dict_partitions
WHERE subpartition_name IS NULL AND table_owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL') AND partitioning_type IN ('LIST', 'RANGE', 'HASH')) GROUP BY source_id, schema, table_name, partition_name, type, position, values
)
SELECT source_id, schema, table_name, partition_name, type, key, coalesce(values = 'DEFAULT', false) AS is_default,
    CASE WHEN values = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(values, ',') END AS values
FROM cat WHERE type = 'LIST' AND ncols = 1
UNION ALL
SELECT source_id, schema, table_name, partition_name, type, key, false, [lag(values, 1, 'MINVALUE') OVER (PARTITION BY source_id, schema, table_name ORDER BY position, values NULLS FIRST, partition_name), values]
FROM cat WHERE type = 'RANGE' AND ncols = 1
UNION ALL
SELECT source_id, schema, table_name, partition_name, type, key, false, [CAST(position - 1 AS VARCHAR)] FROM cat WHERE type = 'HASH'
