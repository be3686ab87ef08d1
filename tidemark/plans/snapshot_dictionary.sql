-- rows landed per dictionary relation and source
SELECT 'dict_tables' AS relation, source_id, count(*) AS rows FROM dict_tables GROUP BY source_id
UNION ALL
SELECT 'dict_columns' AS relation, source_id, count(*) AS rows FROM dict_columns GROUP BY source_id
UNION ALL
SELECT 'dict_constraints' AS relation, source_id, count(*) AS rows FROM dict_constraints GROUP BY source_id
UNION ALL
SELECT 'dict_source' AS relation, source_id, count(*) AS rows FROM dict_source GROUP BY source_id
UNION ALL
SELECT 'dict_segments' AS relation, source_id, count(*) AS rows FROM dict_segments GROUP BY source_id
UNION ALL
SELECT 'dict_partitions' AS relation, source_id, count(*) AS rows FROM dict_partitions GROUP BY source_id
UNION ALL
SELECT 'dict_sequences' AS relation, source_id, count(*) AS rows FROM dict_sequences GROUP BY source_id
