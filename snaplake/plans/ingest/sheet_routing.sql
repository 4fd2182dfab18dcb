-- Work out each sheet's place in the next zones and find sheets that would collide there.
WITH routes AS (
    SELECT DISTINCT source, sheet, string_split(source, '/') AS parts,
           concat(array_to_string(parts[:-2], '/'), '/',
                  replace(replace(parts[-1], '.xlsx', '') || '/' || sheet, ' ', '_'), '.csv')
               AS tail
    FROM sheet_rows
)
SELECT source, sheet, 'processed/' || tail AS csv_key,
       'curated-parquet/' || replace(tail, '.csv', '.parquet') AS parquet_key,
       count(*) OVER (PARTITION BY tail) AS sheets_on_key
FROM routes
