-- Tell real leavers from renumbered members, missing workbooks and passing absences.
WITH members AS (
    SELECT s_no, source, year || month || day AS date,
           nullif(lower(trim(names, ' ')), '') AS person_name, nullif(trim(doj, ' '), '') AS joined
    FROM roster
    WHERE s_no IS NOT NULL
),
later AS (FROM members WHERE date = '20260624'),
gone AS (
    SELECT s_no,
           EXISTS (FROM later l WHERE l.person_name = m.person_name AND l.joined = m.joined)
               AS renumbered,
           source IS NOT NULL AND NOT EXISTS (FROM later l WHERE l.source = m.source) AS missing,
           s_no IN (SELECT s_no FROM members WHERE date > '20260624') AS returned
    FROM members m
    WHERE date = '20260622' AND s_no NOT IN (SELECT s_no FROM later)
)
SELECT s_no,
       CASE WHEN bool_or(renumbered) THEN 'RENUMBERED' WHEN bool_or(missing) THEN 'WORKBOOK MISSING'
            WHEN bool_or(returned) THEN 'RETURNED' ELSE 'LEFT' END AS reason
FROM gone
GROUP BY s_no
