-- Rank the 20 skills that most members have.
WITH mentions AS (
    SELECT names, trim(unnest(regexp_split_to_array(replace(skill_set, '"', ''), ' \| |,')), ' ')
               AS skill
    FROM roster
    WHERE s_no IS NOT NULL AND year || month = '202606'
)
SELECT skill, count(DISTINCT names) AS team_members_with_skill
FROM mentions
WHERE length(skill) >= 3
GROUP BY skill
ORDER BY team_members_with_skill DESC, skill
LIMIT 20
