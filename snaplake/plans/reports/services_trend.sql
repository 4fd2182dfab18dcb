-- Count services and categories for every day.
SELECT year, month, day, count(category) AS service_count, count(DISTINCT category) AS categories
FROM services
GROUP BY ALL
HAVING service_count > 0
ORDER BY ALL
