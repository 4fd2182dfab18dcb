-- Show which sheets lose a title row, are skipped, or seem to get the wrong header.
WITH sheets AS (
    SELECT source, sheet, list(list_count(cells) ORDER BY row_idx) AS filled
    FROM sheet_rows
    GROUP BY source, sheet
)
SELECT source, sheet, filled[1] <= 1 AS has_title,
       CASE WHEN len(filled) - has_title::INT < 2 THEN 'SKIPPED'
            WHEN filled[1 + has_title::INT] <= 1 THEN 'DOUBTFUL' ELSE 'KEPT' END AS outcome
FROM sheets
