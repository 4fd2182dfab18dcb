-- List the services in every snapshot of a month.
SELECT category, service_name, year, month, day
FROM services
WHERE year || month = '202606'
ORDER BY category NULLS LAST, service_name NULLS LAST
