-- Show which services lost skilled members between two days, and which are now uncovered.
WITH offered AS (
    SELECT DISTINCT lower(trim(service_name, ' ')) AS service
    FROM services
    WHERE trim(service_name, ' ') <> '' AND year || month || day = '20260624'
),
team AS (
    SELECT s_no, day, lower(skill_set) AS text, max(day) OVER (PARTITION BY s_no) = '22' AS leaves
    FROM roster
    WHERE s_no IS NOT NULL AND year || month || day IN ('20260622', '20260624')
)
SELECT service,
       count(DISTINCT s_no) FILTER (day = '22') AS members_before,
       count(DISTINCT s_no) FILTER (leaves) AS leavers,
       count(DISTINCT s_no) FILTER (day = '24') AS members_after,
       members_after = 0 AS now_gap
FROM offered JOIN team ON contains(text, service)
GROUP BY service
HAVING leavers > 0
