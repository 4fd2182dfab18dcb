-- Group the serial numbers that renumbering and renaming tie together.
WITH RECURSIVE persons AS (
    SELECT DISTINCT s_no, lower(trim(names, ' ')) AS person_name, trim(doj, ' ') AS joined
    FROM roster
    WHERE s_no IS NOT NULL AND trim(names, ' ') <> '' AND trim(doj, ' ') <> ''
),
links AS (
    SELECT DISTINCT a.s_no AS here, b.s_no AS there
    FROM persons a JOIN persons b USING (person_name, joined)
),
reach(s_no, here) AS (
    SELECT s_no, s_no FROM roster WHERE s_no IS NOT NULL
    UNION
    SELECT s_no, there FROM reach JOIN links USING (here)
)
SELECT s_no, min(here) AS group_id, count(DISTINCT here) AS group_size
FROM reach
GROUP BY s_no
