-- Count members, domains and members with skills for every day.
SELECT year, month, day, count(*) AS total_members, count(DISTINCT domain) AS domains_covered,
       count(nullif(skill_set, '')) AS members_with_skills
FROM roster
WHERE s_no IS NOT NULL
GROUP BY ALL
ORDER BY ALL
