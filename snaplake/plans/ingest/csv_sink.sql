-- Write decoded sheets as the CSV audit trail and return a checksum for each.
WITH untitled AS (
    FROM sheet_rows
    QUALIFY row_idx > min(row_idx) OVER (PARTITION BY source, sheet) OR list_count(cells) > 1
),
kept AS (
    SELECT *, row_idx = min(row_idx) OVER (PARTITION BY source, sheet) AS is_header
    FROM untitled
    QUALIFY count(*) OVER (PARTITION BY source, sheet) >= 2
),
records AS (
    SELECT *, [if(regexp_matches(cell, '[",\r\n]'), '"' || replace(cell, '"', '""') || '"',
                  coalesce(cell, '')) FOR cell IN cells] AS fields,
           if(fields = [''], '""', coalesce(array_to_string(fields, ','), '')) AS line
    FROM kept
),
files AS (
    SELECT source, sheet, count(*) AS records,
           string_agg(line || chr(13) || chr(10), '' ORDER BY row_idx) AS text
    FROM records
    GROUP BY source, sheet
)
SELECT source, sheet, records, strlen(text) AS size_bytes, sha256(text) AS sha256 FROM files
