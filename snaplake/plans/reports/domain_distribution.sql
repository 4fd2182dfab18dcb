-- Count the members of each domain on each day.
WITH stored AS (
    SELECT year, month, day, domain AS spelling, count(*) AS member_count
    FROM roster
    WHERE s_no IS NOT NULL
    GROUP BY ALL
)
SELECT year, month, day,
       if(trim(spelling, ' ') <> '', trim(spelling, ' '), 'Not Specified') AS domain, member_count
FROM stored
ORDER BY year, month, day, member_count DESC
