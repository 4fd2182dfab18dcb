-- Mark each service as covered by the team's skills or as a gap.
WITH named AS (FROM services WHERE service_name IS NOT NULL AND year || month = '202606'),
texts AS (
    SELECT DISTINCT lower(skill_set) AS text
    FROM roster
    WHERE s_no IS NOT NULL AND year || month = '202606'
),
covered AS (
    SELECT DISTINCT service_name, 'COVERED' AS status
    FROM (SELECT DISTINCT service_name FROM named)
    JOIN texts ON text LIKE concat('%', lower(service_name), '%')
)
SELECT category, service_name, coalesce(status, 'GAP') AS coverage_status
FROM named LEFT JOIN covered USING (service_name)
ORDER BY coverage_status, category NULLS LAST
