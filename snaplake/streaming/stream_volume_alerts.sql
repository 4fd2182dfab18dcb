-- Alert on sheets whose logged valid rows drop by over 20% or rise by over 50%.
WITH counts AS (
    SELECT source, sheet, year, month, day,
           first(valid_rows ORDER BY processed_at DESC, valid_rows DESC) AS row_count
    FROM audit_runs
    WHERE source || sheet || processed_at IS NOT NULL AND valid_rows IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT *, lag(row_count) OVER (PARTITION BY source, sheet ORDER BY year, month, day)
                  AS prev_count
    FROM counts
)
SELECT *, CASE WHEN 5 * row_count < 4 * prev_count THEN 'DROPPED'
               WHEN 2 * row_count > 3 * prev_count THEN 'INCREASED' END AS status
FROM series
WHERE status IS NOT NULL
