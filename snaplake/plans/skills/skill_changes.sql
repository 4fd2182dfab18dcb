-- List the skills that each member gained or lost over time.
WITH members AS (SELECT *, year || month || day AS date FROM roster WHERE s_no IS NOT NULL),
steps AS (
    SELECT *, lag(date) OVER (PARTITION BY s_no ORDER BY date) AS previous
    FROM (SELECT DISTINCT s_no, year, month, day, date FROM members)
    QUALIFY previous IS NOT NULL
),
mentions AS (
    SELECT s_no AS holder, date AS listed,
           trim(unnest(regexp_split_to_array(replace(skill_set, '"', ''), ' \| |,')), ' ') AS skill
    FROM members
),
held AS (FROM mentions WHERE length(skill) >= 3),
earlier AS (
    SELECT s_no, year, month, day, skill FROM steps JOIN held ON holder = s_no AND listed = previous
),
later AS (
    SELECT s_no, year, month, day, skill FROM steps JOIN held ON holder = s_no AND listed = date
)
SELECT *, 'GAINED' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'LOST' FROM (FROM earlier EXCEPT FROM later)
