-- Track the share of each day's services that the same day's team covers.
WITH offered AS (
    SELECT DISTINCT year, month, day, lower(trim(service_name, ' ')) AS service
    FROM services
    WHERE trim(service_name, ' ') <> ''
),
texts AS (SELECT year, month, day, lower(skill_set) AS text FROM roster WHERE s_no IS NOT NULL),
days AS (
    SELECT year, month, day, count(DISTINCT service) AS services,
           count(DISTINCT service) FILTER (contains(text, service)) AS covered
    FROM offered LEFT JOIN texts USING (year, month, day)
    GROUP BY year, month, day
)
SELECT *, services - covered AS gaps,
       ((20000 * covered + services) // (2 * services))::DOUBLE / 100 AS coverage_pct
FROM days
