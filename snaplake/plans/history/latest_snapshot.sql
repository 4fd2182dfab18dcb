-- Show the team from the newest snapshot up to a date; with `None`, from the newest of all.
SELECT *
FROM roster
WHERE s_no IS NOT NULL AND year || month || day <= '20260628'
QUALIFY rank() OVER (ORDER BY year || month || day DESC) = 1
