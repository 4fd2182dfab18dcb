-- Show the roster history with personal columns masked.
SELECT * REPLACE (sha256('demo-salt' || names) AS names, sha256('demo-salt' || doj) AS doj)
FROM roster
