-- Find the skills that members tend to have together.
WITH team AS (FROM roster WHERE s_no IS NOT NULL AND year || month || day = '20260624'),
mentions AS (
    SELECT s_no,
           trim(unnest(regexp_split_to_array(replace(skill_set, '"', ''), ' \| |,')), ' ') AS skill
    FROM team
),
held AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS holders
    FROM (SELECT DISTINCT * FROM mentions WHERE length(skill) >= 3)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS members,
       a.holders AS members_a, b.holders AS members_b,
       count(*) * (SELECT count(DISTINCT s_no) FROM team) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.s_no = b.s_no AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.holders, b.holders
HAVING count(*) >= 2
