-- Log the columns added, dropped or retyped between a sheet's consecutive snapshots.
WITH last_runs AS (
    SELECT source, sheet, year || month || day AS date, sheet_columns
    FROM audit_runs
    WHERE source || sheet || processed_at IS NOT NULL AND sheet_columns IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY source, sheet, date ORDER BY processed_at DESC) = 1
),
steps AS (
    SELECT *, lag(date) OVER (PARTITION BY source, sheet ORDER BY date) AS previous
    FROM (SELECT DISTINCT source, sheet, date FROM last_runs)
    QUALIFY previous IS NOT NULL
),
entries AS (
    SELECT source, sheet, date AS logged, entry.name AS column_name, min(entry.type) AS type
    FROM (SELECT *, unnest(sheet_columns) AS entry FROM last_runs)
    WHERE entry.name || entry.type IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT source, sheet, date, column_name,
           min(type) FILTER (logged = previous) AS old_type,
           min(type) FILTER (logged = date) AS new_type
    FROM steps JOIN entries USING (source, sheet)
    WHERE logged IN (previous, date)
    GROUP BY source, sheet, date, column_name
)
SELECT source, sheet, date[1:4] AS year, date[5:6] AS month, date[7:8] AS day, column_name,
       CASE WHEN old_type IS NULL THEN 'ADDED' WHEN new_type IS NULL THEN 'DROPPED'
            ELSE 'RETYPED' END AS change,
       old_type, new_type
FROM compared
WHERE old_type IS DISTINCT FROM new_type
