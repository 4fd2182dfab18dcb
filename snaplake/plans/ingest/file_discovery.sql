-- List the workbooks and CSV files that the ingest and conversion jobs will pick up.
SELECT 'raw' AS zone, path, size_bytes, modified_at
FROM raw_files
WHERE path LIKE 'raw/%' AND path ILIKE '%.xlsx'
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, version_id DESC) = 1
UNION ALL
SELECT 'processed', path, size_bytes, modified_at
FROM processed_files
WHERE path LIKE 'processed/%' AND path ILIKE '%.csv'
