-- Decide for each curated folder whether its files' schemas combine into one table.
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
tables AS (
    SELECT table_name, count(*) AS files,
           count(DISTINCT list_sort(list_distinct(
               [entry FOR entry IN file_columns IF entry.name || entry.type IS NOT NULL]
           ))) AS schemas
    FROM files
    WHERE file_columns IS NOT NULL
    GROUP BY table_name
),
judged AS (SELECT *, len(given) > 1 AND given <> ['double', 'long'] AS clash FROM types)
SELECT table_name, files, schemas, count(column_name) AS merged_columns,
       count(*) FILTER (clash) = 0 AS compatible,
       coalesce(list(column_name ORDER BY column_name) FILTER (clash), []) AS conflicts
FROM tables LEFT JOIN judged USING (table_name)
GROUP BY table_name, files, schemas
