-- Sum valid, rejected and duplicate rows for every day.
WITH days AS (
    SELECT year, month, day, sum(valid_rows) AS v, sum(rejected_rows) AS r,
           sum(duplicates_removed) AS d, sum(total_rows) AS t
    FROM audit_runs
    GROUP BY ALL
)
SELECT year, month, day, v::BIGINT AS valid_rows, r::BIGINT AS rejected_rows,
       d::BIGINT AS duplicates_removed, t::BIGINT AS total_rows,
       (sign(v) * sign(t) * ((20000 * abs(v) + abs(t)) // nullif(2 * abs(t), 0)))::DOUBLE / 100
           AS data_quality_pct
FROM days
ORDER BY ALL
