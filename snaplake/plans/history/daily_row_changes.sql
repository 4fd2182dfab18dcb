-- Log the members added, removed or changed in each snapshot.
WITH members AS (
    SELECT *, make_date(year::INT, month::INT, day::INT) AS date FROM roster WHERE s_no IS NOT NULL
),
steps AS (
    SELECT year, month, day, date, lag(date) OVER (ORDER BY date) AS previous
    FROM (SELECT DISTINCT year, month, day, date FROM members)
    QUALIFY previous IS NOT NULL
),
states AS (
    SELECT s_no, date, names, skill_set, domain, doj
    FROM members
    QUALIFY row_number() OVER (PARTITION BY s_no, date ORDER BY names, skill_set, domain, doj) = 1
),
earlier AS (SELECT year, month, day, s.* FROM steps JOIN states s ON s.date = previous),
later AS (SELECT year, month, day, s.* FROM steps JOIN states s USING (date)),
compared AS (
    SELECT year, month, day, s_no,
           CASE WHEN e.date IS NULL THEN 'ADDED' WHEN l.date IS NULL THEN 'REMOVED'
                ELSE 'CHANGED' END AS change,
           if(e.names IS DISTINCT FROM l.names, ['names'], [])
           || if(e.skill_set IS DISTINCT FROM l.skill_set, ['skill_set'], [])
           || if(e.domain IS DISTINCT FROM l.domain, ['domain'], [])
           || if(e.doj IS DISTINCT FROM l.doj, ['doj'], []) AS differing
    FROM earlier e FULL JOIN later l USING (year, month, day, s_no)
)
SELECT year, month, day, s_no, change, if(change = 'CHANGED', differing, []) AS changed_columns
FROM compared
WHERE change <> 'CHANGED' OR len(differing) > 0
