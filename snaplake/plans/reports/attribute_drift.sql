-- Find members whose domain changed from one day of a month to the next.
WITH yesterday AS (
    SELECT s_no, year, month, printf('%02d', day::INT + 1) AS day, domain AS old_domain
    FROM roster
)
SELECT s_no, names, old_domain, domain AS new_domain, 'DOMAIN CHANGED' AS change_type,
       day AS detected_on_day
FROM roster JOIN yesterday USING (s_no, year, month, day)
WHERE domain <> old_domain
ORDER BY detected_on_day, s_no
