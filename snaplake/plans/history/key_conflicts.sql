-- Find serial numbers that occur more than once in a snapshot.
SELECT year, month, day, s_no, count(*) AS row_count,
       count(DISTINCT (names, skill_set, domain, doj)) AS variants,
       count(DISTINCT source) AS sources, if(variants = 1, 'COPY', 'CONFLICT') AS kind
FROM roster
WHERE s_no IS NOT NULL
GROUP BY year, month, day, s_no
HAVING row_count > 1
