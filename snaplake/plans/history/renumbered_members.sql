-- Find people whose serial number changed, which would otherwise look like turnover.
WITH members AS (
    SELECT *, make_date(year::INT, month::INT, day::INT) AS date FROM roster WHERE s_no IS NOT NULL
),
steps AS (
    SELECT year, month, day, date, lag(date) OVER (ORDER BY date) AS previous
    FROM (SELECT DISTINCT year, month, day, date FROM members)
    QUALIFY previous IS NOT NULL
),
numbers AS (
    SELECT date, lower(trim(names, ' ')) AS person_name, trim(doj, ' ') AS joined,
           min(s_no) AS number
    FROM members
    WHERE trim(names, ' ') <> '' AND trim(doj, ' ') <> ''
    GROUP BY ALL
    HAVING count(DISTINCT s_no) = 1
)
SELECT year, month, day, l.person_name, l.joined AS doj, e.number AS old_s_no, l.number AS new_s_no
FROM steps
JOIN numbers l USING (date)
JOIN numbers e ON e.date = previous AND e.person_name = l.person_name AND e.joined = l.joined
WHERE e.number <> l.number
