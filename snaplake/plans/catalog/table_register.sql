-- Store the roster and the services by day, and register them to be queried by name.
SELECT 'roster' AS table_name, year, month, day, count(*) AS row_count FROM roster GROUP BY ALL
UNION ALL
SELECT 'services', year, month, day, count(*) FROM services GROUP BY ALL
