-- List the members who joined between two days.
WITH earlier AS (FROM roster WHERE year || month || day = '20260622'),
later AS (FROM roster WHERE year || month || day = '20260624')
SELECT s_no, names AS new_member, skill_set, domain, doj, year, month, day AS onboarded_day
FROM later ANTI JOIN earlier USING (s_no)
WHERE s_no IS NOT NULL
ORDER BY s_no
