-- List the team members in every snapshot of a month.
SELECT s_no AS serial_no, names AS team_member, skill_set, domain, doj AS date_of_joining,
       year, month, day
FROM roster
WHERE s_no IS NOT NULL AND year || month = '202606'
ORDER BY serial_no
