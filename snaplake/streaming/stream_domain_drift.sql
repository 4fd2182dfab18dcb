-- Track each member's domain and its changes as snapshots arrive, some of them late.
WITH labels AS (
    SELECT s_no, make_date(year::INT, month::INT, day::INT) AS date,
           min(if(trim(domain, ' ') <> '', trim(domain, ' '), 'Not Specified')) AS label
    FROM roster
    WHERE s_no IS NOT NULL
    GROUP BY ALL
),
series AS (SELECT *, lag(label) OVER (PARTITION BY s_no ORDER BY date) AS was FROM labels)
SELECT s_no, max(date) AS last_seen, arg_max(label, date) AS domain,
       count(*) FILTER (was <> label) AS changes, max(date) FILTER (was <> label) AS changed_on,
       arg_max(was, date) FILTER (was <> label) AS previous_domain
FROM series
GROUP BY s_no
