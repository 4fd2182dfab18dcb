-- Pair members with the cloud services that share a keyword with their skills.
WITH keywords AS (SELECT unnest(['azure', 'aws', 'docker']) AS keyword),
members AS (
    SELECT row_number() OVER () AS member_row, names, domain, lower(skill_set) AS text
    FROM roster
    WHERE s_no IS NOT NULL AND year || month = '202606'
),
offers AS (
    SELECT row_number() OVER () AS service_row, category, service_name
    FROM services
    WHERE year || month = '202606'
),
pairs AS (
    SELECT DISTINCT member_row, service_row, names, domain, category, service_name
    FROM keywords
    JOIN members ON contains(text, keyword)
    JOIN offers ON contains(lower(service_name), keyword)
)
SELECT names AS team_member, domain, category AS service_category, service_name
FROM pairs
ORDER BY team_member NULLS LAST, service_category NULLS LAST
