-- Map each sheet's headers to column names and flag those that collide.
WITH untitled AS (
    FROM sheet_rows
    QUALIFY row_idx > min(row_idx) OVER (PARTITION BY source, sheet) OR list_count(cells) > 1
),
kept AS (
    SELECT *, row_idx = min(row_idx) OVER (PARTITION BY source, sheet) AS is_header
    FROM untitled
    QUALIFY count(*) OVER (PARTITION BY source, sheet) >= 2
),
filled AS (
    SELECT *, if(header <> '', header, 'Unnamed: ' || column_idx) AS text,
           row_number() OVER (PARTITION BY source, sheet, text ORDER BY column_idx) - 1 AS repeats
    FROM (
        SELECT source, sheet, unnest(range(len(cells)))::INT AS column_idx, unnest(cells) AS header
        FROM kept
        WHERE is_header
    )
),
labelled AS (SELECT *, if(repeats > 0, text || '.' || repeats, text) AS label FROM filled)
SELECT source, sheet, column_idx, header,
       translate(regexp_replace(lower(label), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' .', '__')
           AS column_name,
       count(*) OVER (PARTITION BY source, sheet, column_name) > 1 AS collides
FROM labelled
