-- Write the rows that fail validation, masked and with reasons, to the validation reports.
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
SELECT row_id, source, sheet,
       strftime(date, '%Y') AS year, strftime(date, '%m') AS month, strftime(date, '%d') AS day,
       s_no, sha256('demo-salt' || names) AS names, skill_set, domain, doj, failed_rules AS reasons
FROM checked
WHERE NOT is_valid
