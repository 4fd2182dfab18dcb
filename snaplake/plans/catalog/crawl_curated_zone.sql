-- Add the curated zone's new tables, columns and days to the catalog; log what has gone.
WITH files AS (
    SELECT *, split_part(path, '/', 2) AS table_name
    FROM curated_files
    WHERE regexp_matches(path, '^curated/[^/]+/') AND NOT ends_with(path, '.json')
),
types AS (
    SELECT table_name, entry.name AS column_name, list_sort(list(DISTINCT entry.type)) AS given
    FROM (SELECT table_name, unnest(file_columns) AS entry FROM files)
    WHERE entry.name || entry.type IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, CASE WHEN given = ['double', 'long'] THEN 'double' WHEN len(given) > 1 THEN 'string'
                   ELSE given[1] END AS observed_type,
           coalesce(max(column_idx) OVER (PARTITION BY table_name), -1)
           + row_number() OVER (PARTITION BY table_name, column_idx IS NULL ORDER BY column_name)
               AS appended_idx
    FROM catalog_columns FULL JOIN types USING (table_name, column_name)
)
SELECT table_name, column_name, coalesce(column_idx, appended_idx)::INT AS column_idx,
       coalesce(data_type, observed_type) AS data_type, observed_type,
       CASE WHEN compared.data_type IS NULL THEN 'added' WHEN given IS NULL THEN 'missing'
            WHEN compared.data_type <> observed_type THEN 'type_differs'
            ELSE 'unchanged' END AS status
FROM compared
