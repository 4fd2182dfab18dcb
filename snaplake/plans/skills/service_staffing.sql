-- Count the members who can support each service, to find those that hang on one person.
WITH offered AS (
    SELECT DISTINCT lower(trim(service_name, ' ')) AS service
    FROM services
    WHERE trim(service_name, ' ') <> '' AND year || month || day = '20260624'
),
team AS (FROM roster WHERE s_no IS NOT NULL AND year || month || day = '20260624')
SELECT service, count(DISTINCT s_no) AS members, count(DISTINCT source) AS sources,
       CASE members WHEN 0 THEN 'GAP' WHEN 1 THEN 'SINGLE' ELSE 'COVERED' END AS status,
       if(members = 1, min(s_no), NULL) AS sole_s_no
FROM offered LEFT JOIN team ON contains(lower(skill_set), service)
GROUP BY service
