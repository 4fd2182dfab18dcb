-- Show the team as it stood on one day.
SELECT s_no, names, skill_set, domain, doj
FROM roster
WHERE s_no IS NOT NULL AND year || month || day = '20260623'
ORDER BY s_no
