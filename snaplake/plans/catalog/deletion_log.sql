-- Log the catalog's tables and partitions whose data has gone, without removing them.
WITH files AS (
    SELECT *, split_part(path, '/', 2) AS table_name
    FROM curated_files
    WHERE regexp_matches(path, '^curated/[^/]+/') AND NOT ends_with(path, '.json')
)
SELECT 'table' AS kind, table_name, NULL AS year, NULL AS month, NULL AS day
FROM (SELECT table_name FROM catalog_columns UNION SELECT table_name FROM catalog_partitions)
ANTI JOIN files USING (table_name)
UNION ALL
SELECT 'partition', table_name, year, month, day
FROM catalog_partitions p
ANTI JOIN files f ON f.table_name = p.table_name AND starts_with(
    path, format('curated/{}/year={}/month={}/day={}/', p.table_name, year, month, day)
)
