-- the editable migration plan for every column of every catalog table
WITH c AS (
    SELECT *, CASE
    WHEN type_name IN ('VARCHAR2', 'NVARCHAR2') THEN 'character varying(' || length || ')'
    WHEN type_name IN ('CHAR', 'NCHAR') THEN 'character(' || length || ')'
    WHEN type_name IN ('CLOB', 'LONG') THEN 'text'
    WHEN type_name = 'NUMBER' THEN CASE WHEN precision IS NULL THEN 'numeric'
        WHEN scale = 0 THEN CASE WHEN precision < 5 THEN 'smallint' WHEN precision < 10 THEN 'integer'
                                 WHEN precision < 19 THEN 'bigint' ELSE 'numeric(' || precision || ')' END
        ELSE 'numeric(' || precision || ', ' || scale || ')' END
    WHEN type_name = 'FLOAT' THEN CASE WHEN precision < 54 THEN 'float(' || precision || ')' ELSE 'numeric' END
    WHEN type_name = 'BINARY_FLOAT' THEN 'real'
    WHEN type_name = 'BINARY_DOUBLE' THEN 'double precision'
    WHEN type_name IN ('RAW', 'BLOB', 'BFILE', 'LONG RAW') THEN 'bytea'
    WHEN type_name = 'DATE' THEN 'timestamp(0) without time zone'
    WHEN substr(type_name, 1, 9) = 'TIMESTAMP' THEN CASE WHEN length(type_name) < 17
        THEN 'timestamp(' || coalesce(least(scale, 6), 6) || ') without time zone'
        ELSE 'timestamp(' || coalesce(least(scale, 6), 6) || ') with time zone' END
    WHEN substr(type_name, 1, 8) = 'INTERVAL' THEN CASE WHEN substr(type_name, 10, 3) = 'DAY'
        THEN 'interval(' || coalesce(least(scale, 6), 6) || ')' ELSE 'interval(0)' END
    WHEN type_name IN ('SYS.XMLTYPE', 'PUBLIC.XMLTYPE') THEN 'xml'
    ELSE 'text' END AS target_type FROM (WITH objs AS (
    (SELECT source_id, owner, table_name FROM dict_tables WHERE owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL') AND temporary = 'N' AND secondary = 'N' AND nested = 'NO' AND dropped = 'NO'
     UNION
     SELECT DISTINCT source_id, owner, name FROM dict_source WHERE type = 'VIEW' AND owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL'))
    EXCEPT
    SELECT source_id, owner, table_name FROM dict_tables WHERE mview_kind IN ('MVIEW', 'MVIEW LOG')
), cols AS (
    SELECT c.* FROM dict_columns c SEMI JOIN objs o USING (source_id, owner, table_name)
)
SELECT source_id, owner AS schema, table_name, column_name, CAST(column_id AS INT) AS position,
    CASE WHEN data_type_owner IS NOT NULL THEN data_type_owner || '.' || data_type ELSE data_type END AS type_name,
    char_length AS length, data_precision AS precision, data_scale AS scale, nullable = 'Y' AS nullable,
    data_default AS default_value
FROM cols) SEMI JOIN (SELECT source_id, owner AS schema, table_name FROM dict_tables WHERE owner NOT IN ('ANONYMOUS', 'APEX_PUBLIC_USER', 'APEX_030200', 'APEX_040000', 'APEX_050000', 'APPQOSSYS', 'AUDSYS', 'AURORA$JIS$UTILITY$', 'AURORA$ORB$UNAUTHENTICATED', 'CTXSYS', 'DBSFWUSER', 'DBSNMP', 'DIP', 'DMSYS', 'DVSYS', 'DVF', 'EXFSYS', 'FLOWS_30000', 'FLOWS_FILES', 'GDOSYS', 'GGSYS', 'GSMADMIN_INTERNAL', 'GSMCATUSER', 'GSMUSER', 'LBACSYS', 'MDDATA', 'MDSYS', 'MGMT_VIEW', 'ODM', 'ODM_MTR', 'OJVMSYS', 'OLAPSYS', 'ORACLE_OCM', 'ORDDATA', 'ORDPLUGINS', 'ORDSYS', 'OSE$HTTP$ADMIN', 'OUTLN', 'PDBADMIN', 'REMOTE_SCHEDULER_AGENT', 'SI_INFORMTN_SCHEMA', 'SPATIAL_WFS_ADMIN_USR', 'SPATIAL_CSW_ADMIN_USR', 'SYS', 'SYS$UMF', 'SYSBACKUP', 'SYSDG', 'SYSKM', 'SYSMAN', 'SYSRAC', 'SYSTEM', 'TRACESRV', 'MTSSYS', 'OASPUBLIC', 'OWBSYS', 'OWBSYS_AUDIT', 'PERFSTAT', 'WEBSYS', 'WK_PROXY', 'WKSYS', 'WK_TEST', 'WMSYS', 'XDB', 'XS$NULL') AND temporary = 'N' AND secondary = 'N' AND nested = 'NO' AND dropped = 'NO' AND coalesce(mview_kind <> 'MVIEW', true) AND coalesce(mview_kind <> 'MVIEW LOG', true)) USING (source_id, schema, table_name)
), pk AS (SELECT DISTINCT source_id, schema, table_name, column_name FROM (WITH k AS (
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
FROM k) WHERE is_primary)
SELECT c.source_id, c.schema AS orig_schema, c.table_name AS orig_table, c.column_name AS orig_column,
    CASE WHEN strlen(CASE WHEN upper(c.schema) = c.schema THEN lower(c.schema) ELSE c.schema END) <= 63 THEN CASE WHEN upper(c.schema) = c.schema THEN lower(c.schema) ELSE c.schema END ELSE substr(CASE WHEN upper(c.schema) = c.schema THEN lower(c.schema) ELSE c.schema END, 1, len(list_filter(range(1, least(length(CASE WHEN upper(c.schema) = c.schema THEN lower(c.schema) ELSE c.schema END), 63) + 1), lambda i: strlen(substr(CASE WHEN upper(c.schema) = c.schema THEN lower(c.schema) ELSE c.schema END, 1, i)) <= 63))) END AS schema, CASE WHEN strlen(CASE WHEN upper(c.table_name) = c.table_name THEN lower(c.table_name) ELSE c.table_name END) <= 63 THEN CASE WHEN upper(c.table_name) = c.table_name THEN lower(c.table_name) ELSE c.table_name END ELSE substr(CASE WHEN upper(c.table_name) = c.table_name THEN lower(c.table_name) ELSE c.table_name END, 1, len(list_filter(range(1, least(length(CASE WHEN upper(c.table_name) = c.table_name THEN lower(c.table_name) ELSE c.table_name END), 63) + 1), lambda i: strlen(substr(CASE WHEN upper(c.table_name) = c.table_name THEN lower(c.table_name) ELSE c.table_name END, 1, i)) <= 63))) END AS table_name,
    CASE WHEN strlen(CASE WHEN upper(c.column_name) = c.column_name THEN lower(c.column_name) ELSE c.column_name END) <= 63 THEN CASE WHEN upper(c.column_name) = c.column_name THEN lower(c.column_name) ELSE c.column_name END ELSE substr(CASE WHEN upper(c.column_name) = c.column_name THEN lower(c.column_name) ELSE c.column_name END, 1, len(list_filter(range(1, least(length(CASE WHEN upper(c.column_name) = c.column_name THEN lower(c.column_name) ELSE c.column_name END), 63) + 1), lambda i: strlen(substr(CASE WHEN upper(c.column_name) = c.column_name THEN lower(c.column_name) ELSE c.column_name END, 1, i)) <= 63))) END AS column_name, c.position, c.type_name AS orig_type,
    c.target_type,
    c.nullable, pk.column_name IS NOT NULL AS primary_key, true AS migrate
FROM c LEFT JOIN pk ON pk.source_id = c.source_id AND pk.schema = c.schema AND pk.table_name = c.table_name
    AND pk.column_name = c.column_name
