-- Find sheets and days where the stored snapshot disagrees with the run log.
WITH logged AS (
    SELECT source, sheet, year, month, day,
           first(valid_rows ORDER BY processed_at DESC, valid_rows DESC) AS logged_rows
    FROM audit_runs
    WHERE source || sheet || processed_at IS NOT NULL AND valid_rows IS NOT NULL
    GROUP BY ALL
),
stored AS (
    SELECT source, sheet, year, month, day, count(s_no) AS found
    FROM roster
    WHERE source || sheet IS NOT NULL
    GROUP BY ALL
)
SELECT source, sheet, year, month, day, logged_rows, coalesce(found, 0) AS stored_rows,
       CASE WHEN logged_rows IS NULL AND stored_rows > 0 THEN 'NOT LOGGED'
            WHEN logged_rows > 0 AND stored_rows = 0 THEN 'NOT STORED'
            WHEN logged_rows <> stored_rows THEN 'COUNT DIFFERS' END AS finding
FROM logged FULL JOIN stored USING (source, sheet, year, month, day)
WHERE finding IS NOT NULL
