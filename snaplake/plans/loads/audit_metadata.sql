-- Write the counters of every delivery as the JSON table that the quality reports read.
WITH cleaned AS (
    SELECT row_id, source, sheet, processed_at, timezone('UTC', processed_at)::DATE AS date,
           nullif(trim(s_no, ' '), '') AS s_no, nullif(trim(names, ' '), '') AS names,
           nullif(trim(skill_set, ' '), '') AS skill_set, nullif(trim(domain, ' '), '') AS domain,
           nullif(trim(doj, ' '), '') AS doj
    FROM roster_feed
),
checked AS (
    SELECT *, try_cast(regexp_extract(s_no, '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT) AS number,
           if(number IS NULL, ['s_no_integer'], []) || if(names IS NULL, ['names_present'], [])
               AS failed_rules,
           len(failed_rules) = 0 AS is_valid
    FROM cleaned
)
SELECT source, sheet, processed_at, strftime(date, 'year=%Y/month=%m/day=%d') AS "partition",
       count(*) AS total_rows,
       count(DISTINCT (number, names, skill_set, domain, doj)) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (NOT is_valid) AS rejected_rows,
       total_rows - valid_rows - rejected_rows AS duplicates_removed,
       strftime(date, '%Y') AS year, strftime(date, '%m') AS month, strftime(date, '%d') AS day
FROM checked
GROUP BY source, sheet, processed_at, date
