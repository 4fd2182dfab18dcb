-- For each leaver, find the colleague in the same workbook whose skills are closest.
WITH earlier AS (FROM roster WHERE s_no IS NOT NULL AND year || month || day = '20260622'),
later AS (FROM roster WHERE s_no IS NOT NULL AND year || month || day = '20260624'),
leavers AS (FROM earlier ANTI JOIN later USING (s_no) WHERE source IS NOT NULL),
mentions AS (
    SELECT day, source, s_no,
           trim(unnest(regexp_split_to_array(replace(skill_set, '"', ''), ' \| |,')), ' ') AS skill
    FROM (FROM leavers UNION ALL FROM later)
),
held AS (
    SELECT *, count(*) OVER (PARTITION BY day, source, s_no) AS size
    FROM (SELECT DISTINCT * FROM mentions WHERE length(skill) >= 3)
),
closest AS (
    SELECT l.s_no, source, c.s_no AS replacement_s_no, count(*)::INT AS shared_skills,
           count(*) / (l.size + c.size - count(*)) AS similarity
    FROM held l JOIN held c USING (source, skill)
    WHERE l.day = '22' AND c.day = '24'
    GROUP BY source, l.s_no, l.size, c.s_no, c.size
    QUALIFY row_number() OVER (PARTITION BY source, l.s_no ORDER BY similarity DESC, c.s_no) = 1
)
FROM (SELECT DISTINCT s_no, source FROM leavers) LEFT JOIN closest USING (s_no, source)
