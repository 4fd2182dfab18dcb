-- Find the stretches in which a workbook was missing from the snapshots.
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
    SELECT source, date, found,
           max(if(found > 0, date, NULL)) OVER (PARTITION BY source ORDER BY n) AS last_seen
    FROM expected LEFT JOIN counts USING (source, date)
)
SELECT source, min(date) AS missing_from, max(date) AS missing_to, count(*) AS snapshots_missed,
       last_seen, max(date) = (SELECT max(date) FROM calendar) AS still_missing
FROM series
WHERE found IS NULL
GROUP BY source, last_seen
