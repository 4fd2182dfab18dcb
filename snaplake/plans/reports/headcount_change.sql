-- Compare each day's headcount with the snapshot before.
SELECT year, month, day, count(*) AS current_count,
       lag(count(*)) OVER by_day AS previous_count,
       count(*) - lag(count(*)) OVER by_day AS change
FROM roster
WHERE s_no IS NOT NULL
GROUP BY year, month, day
WINDOW by_day AS (ORDER BY year || month || day)
ORDER BY ALL
