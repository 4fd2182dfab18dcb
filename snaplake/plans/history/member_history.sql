-- Store one row per version of each member, with the dates it held.
WITH members AS (
    SELECT *, make_date(year::INT, month::INT, day::INT) AS date FROM roster WHERE s_no IS NOT NULL
),
calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM members)
),
states AS (
    SELECT s_no, date, names, skill_set, domain, doj
    FROM members
    QUALIFY row_number() OVER (PARTITION BY s_no, date ORDER BY names, skill_set, domain, doj) = 1
),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY s_no, names, skill_set, domain, doj ORDER BY n)
                  AS island
    FROM states JOIN calendar USING (date)
),
runs AS (
    SELECT s_no, names, skill_set, domain, doj, island, min(date) AS valid_from, max(n) + 1 AS n
    FROM islands
    GROUP BY ALL
)
SELECT s_no, (row_number() OVER (PARTITION BY s_no ORDER BY valid_from))::INT AS version,
       names, skill_set, domain, doj, valid_from, date AS valid_to
FROM runs LEFT JOIN calendar USING (n)
