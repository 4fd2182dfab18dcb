-- Count the moves between each pair of domains over all history.
WITH members AS (
    SELECT *, make_date(year::INT, month::INT, day::INT) AS date FROM roster WHERE s_no IS NOT NULL
),
labels AS (
    SELECT s_no, date, min(if(trim(domain, ' ') <> '', trim(domain, ' '), 'Not Specified')) AS label
    FROM members
    GROUP BY ALL
)
SELECT earlier.label AS old_domain, later.label AS new_domain, count(*) AS moves,
       count(DISTINCT later.s_no) AS members, max(later.date) AS last_moved_on
FROM labels later
ASOF JOIN labels earlier ON later.s_no = earlier.s_no AND later.date > earlier.date
GROUP BY ALL
HAVING old_domain <> new_domain
