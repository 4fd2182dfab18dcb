-- Add the curated zone's new day folders to the catalog.
WITH files AS (
    SELECT *, split_part(path, '/', 2) AS table_name
    FROM curated_files
    WHERE regexp_matches(path, '^curated/[^/]+/') AND NOT ends_with(path, '.json')
),
dated AS (
    SELECT table_name, size_bytes,
           unnest(regexp_extract(path, '^curated/[^/]+/year=(\d{4})/month=(\d\d)/day=(\d\d)/',
                                 ['year', 'month', 'day']))
    FROM files
)
SELECT table_name, year, month, day, if(count(registered_at) > 0, 'kept', 'added') AS action,
       count(size_bytes) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM catalog_partitions FULL JOIN (FROM dated WHERE year <> '') USING (table_name, year, month, day)
GROUP BY ALL
