-- Keep daily snapshots current, a day's later run replacing its earlier ones.
WITH feed AS (
    SELECT source, sheet, processed_at AS run, timezone('UTC', processed_at)::DATE AS date,
           max(processed_at) OVER (PARTITION BY source, sheet, date) AS last_run
    FROM roster_feed
)
SELECT source, sheet,
       strftime(date, '%Y') AS year, strftime(date, '%m') AS month, strftime(date, '%d') AS day,
       last_run AS processed_at, count(*) FILTER (run = last_run) AS stored_rows,
       count(*) FILTER (run < last_run) AS superseded_rows
FROM feed
GROUP BY source, sheet, date, last_run
