-- List the members who left between two days.
WITH earlier AS (FROM roster WHERE year || month || day = '20260622'),
later AS (FROM roster WHERE year || month || day = '20260624')
SELECT s_no, names AS offboarded_member, skill_set, domain, year, month, day AS last_seen_day
FROM earlier ANTI JOIN later USING (s_no)
WHERE s_no IS NOT NULL
ORDER BY s_no
