-- Flag days whose headcount fell by over 20% or rose by over 50%.
WITH days AS (
    SELECT year, month, day, count(*) AS n, lag(count(*)) OVER (ORDER BY year || month || day) AS p
    FROM roster
    WHERE s_no IS NOT NULL
    GROUP BY year, month, day
)
SELECT year, month, day, n AS row_count, p AS prev_count,
       (sign(n - p) * ((20000 * abs(n - p) + p) // (2 * p)))::DOUBLE / 100 AS pct_change,
       CASE WHEN 5 * n < 4 * p THEN '⚠ ANOMALY: Row count dropped >20%'
            WHEN 2 * n > 3 * p THEN '⚠ ANOMALY: Row count increased >50%'
            ELSE if(p IS NULL, 'FIRST RUN', '✓ NORMAL') END AS status
FROM days
ORDER BY ALL
