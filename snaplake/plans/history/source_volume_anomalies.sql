-- Flag single workbooks whose row count drops, jumps or falls to nothing.
WITH members AS (
    SELECT *, make_date(year::INT, month::INT, day::INT) AS date FROM roster WHERE s_no IS NOT NULL
),
calendar AS (
    SELECT *, row_number() OVER (ORDER BY date) AS n
    FROM (SELECT DISTINCT year, month, day, date FROM members)
),
counts AS (
    SELECT source, date, count(*) AS found FROM members WHERE source IS NOT NULL GROUP BY ALL
),
expected AS (
    SELECT source, calendar.*
    FROM (SELECT source, min(date) AS first_seen FROM counts GROUP BY source)
    JOIN calendar ON date >= first_seen
),
series AS (
    SELECT source, year, month, day, coalesce(found, 0) AS row_count,
           lag(coalesce(found, 0)) OVER (PARTITION BY source ORDER BY n) AS prev_count
    FROM expected LEFT JOIN counts USING (source, date)
)
SELECT *, CASE WHEN row_count = 0 AND prev_count > 0 THEN 'MISSING'
               WHEN row_count > 0 AND prev_count = 0 THEN 'RETURNED'
               WHEN 5 * row_count < 4 * prev_count THEN 'DROPPED'
               WHEN 2 * row_count > 3 * prev_count THEN 'INCREASED' END AS status
FROM series
WHERE status IS NOT NULL
