-- Log the services added, removed or moved to another category in each snapshot.
WITH states AS (
    SELECT year || month || day AS date, service_name,
           list_sort(list_distinct(list(category))) AS categories
    FROM services
    WHERE service_name IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS previous
    FROM (SELECT DISTINCT date FROM states)
    QUALIFY previous IS NOT NULL
),
earlier AS (
    SELECT steps.date, service_name, categories AS old_categories
    FROM steps JOIN states ON states.date = previous
),
later AS (
    SELECT date, service_name, categories AS new_categories FROM steps JOIN states USING (date)
)
SELECT date[1:4] AS year, date[5:6] AS month, date[7:8] AS day, service_name,
       CASE WHEN old_categories IS NULL THEN 'ADDED' WHEN new_categories IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS change,
       old_categories, new_categories
FROM earlier FULL JOIN later USING (date, service_name)
WHERE old_categories IS DISTINCT FROM new_categories
