-- Merge the feed into the stored table of current members by serial number.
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
),
newest AS (
    SELECT number AS s_no,
           first({names: names, skill_set: skill_set, domain: domain, doj: doj}
                 ORDER BY processed_at DESC, row_id DESC) AS incoming
    FROM checked
    WHERE is_valid
    GROUP BY number
),
latest AS (
    FROM roster WHERE s_no IS NOT NULL QUALIFY rank() OVER (ORDER BY year || month || day DESC) = 1
),
target AS (
    SELECT s_no, first({names: names, skill_set: skill_set, domain: domain, doj: doj}
                       ORDER BY names, skill_set, domain, doj) AS stored
    FROM latest
    GROUP BY s_no
)
SELECT s_no, unnest(coalesce(incoming, stored)),
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN coalesce(incoming, stored) IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS action
FROM target FULL JOIN newest USING (s_no)
