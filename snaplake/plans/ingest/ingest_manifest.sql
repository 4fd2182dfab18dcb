-- Account for every workbook: written, failed, still pending or gone.
WITH newest AS (
    SELECT path, version_id, modified_at AS uploaded_at
    FROM raw_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, version_id DESC) = 1
),
tries AS (
    SELECT path, version_id, status AS outcome, processed_at,
           version_id IS NULL OR modified_at = uploaded_at AS counts
    FROM newest FULL JOIN ingest_bookmarks USING (path)
)
SELECT path, version_id,
       CASE WHEN version_id IS NULL THEN 'gone'
            WHEN bool_or(counts AND outcome = 'written') THEN 'written'
            WHEN bool_or(counts AND outcome = 'failed') THEN 'failed'
            ELSE 'pending' END AS status,
       count(DISTINCT processed_at) FILTER (counts) AS attempts,
       max(processed_at) FILTER (counts) AS last_attempt_at
FROM tries
WHERE path LIKE 'raw/%' AND path ILIKE '%.xlsx'
GROUP BY path, version_id
