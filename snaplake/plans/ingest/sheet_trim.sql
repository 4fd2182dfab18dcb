-- Drop merged title rows and skip sheets that hold no data.
WITH untitled AS (
    FROM sheet_rows
    QUALIFY row_idx > min(row_idx) OVER (PARTITION BY source, sheet) OR list_count(cells) > 1
),
kept AS (
    SELECT *, row_idx = min(row_idx) OVER (PARTITION BY source, sheet) AS is_header
    FROM untitled
    QUALIFY count(*) OVER (PARTITION BY source, sheet) >= 2
)
SELECT source, sheet, row_idx, cells FROM kept
