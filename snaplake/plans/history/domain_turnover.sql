-- Explain each domain's monthly headcount by joiners, leavers and moves.
WITH members AS (
    SELECT *, make_date(year::INT, month::INT, day::INT) AS date FROM roster WHERE s_no IS NOT NULL
),
labels AS (
    SELECT s_no, date, min(if(trim(domain, ' ') <> '', trim(domain, ' '), 'Not Specified')) AS label
    FROM members
    GROUP BY ALL
),
months AS (
    SELECT year, month, max(date) AS closes, lag(max(date)) OVER (ORDER BY year, month) AS opens
    FROM members
    GROUP BY year, month
    QUALIFY opens IS NOT NULL
),
earlier AS (SELECT year, month, s_no, label AS was FROM months JOIN labels ON date = opens),
later AS (SELECT year, month, s_no, label AS now FROM months JOIN labels ON date = closes),
sides AS (
    SELECT year, month, was, now, unnest(list_distinct([was, now])) AS domain
    FROM earlier FULL JOIN later USING (year, month, s_no)
)
SELECT year, month, domain,
       count(*) FILTER (was = domain) AS opening,
       count(*) FILTER (was IS NULL) AS onboarded,
       count(*) FILTER (now IS NULL) AS offboarded,
       count(*) FILTER (was <> domain) AS moved_in,
       count(*) FILTER (now <> domain) AS moved_out,
       count(*) FILTER (now = domain) AS closing
FROM sides
GROUP BY year, month, domain
