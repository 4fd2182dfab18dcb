-- Show how much of each day's feed arrived late, and when the day was complete.
WITH feed AS (
    SELECT (source, sheet, processed_at) AS delivery, received_at,
           timezone('UTC', processed_at)::DATE AS date,
           timezone('UTC', received_at)::DATE > date AS late
    FROM roster_feed
)
SELECT strftime(date, '%Y') AS year, strftime(date, '%m') AS month, strftime(date, '%d') AS day,
       count(DISTINCT delivery) AS deliveries,
       count(DISTINCT delivery) FILTER (late) AS late_deliveries,
       count(*) AS total_rows, count(*) FILTER (late) AS late_rows, max(received_at) AS complete_at
FROM feed
GROUP BY date
