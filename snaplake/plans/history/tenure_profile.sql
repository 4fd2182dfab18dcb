-- Show how long the members of each domain have been on the team.
WITH members AS (
    SELECT s_no, if(trim(domain, ' ') <> '', trim(domain, ' '), 'Not Specified') AS label,
           if(regexp_full_match(trim(doj, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?'),
              try_cast(trim(doj, ' ')[1:10] AS DATE), NULL) AS joined
    FROM roster
    WHERE s_no IS NOT NULL AND year || month || day = '20260624'
),
tenures AS (
    SELECT label, DATE '2026-06-24'
                  - min(joined) FILTER (joined BETWEEN '0001-01-01' AND '2026-06-24') AS tenure
    FROM members
    GROUP BY label, s_no
)
SELECT label AS domain, count(*) AS members, count(tenure) AS dated_members,
       avg(tenure) AS mean_days, median(tenure) AS median_days
FROM tenures
GROUP BY label
