-- Write the feed's days into the stored roster history, and sum up each day it then has.
WITH delivered AS (
    SELECT source, timezone('UTC', processed_at)::DATE AS date,
           regexp_full_match(trim(s_no, ' '), '[0-9]{1,18}(\.0)?') AS keyed
    FROM roster_feed
    QUALIFY processed_at = max(processed_at) OVER (PARTITION BY source, sheet, date)
),
history AS (
    SELECT source, make_date(year::INT, month::INT, day::INT) AS date, s_no IS NOT NULL AS keyed
    FROM roster
)
SELECT strftime(date, '%Y') AS year, strftime(date, '%m') AS month, strftime(date, '%d') AS day,
       count(*) AS row_count, count(*) FILTER (keyed) AS keyed_rows,
       count(DISTINCT source) AS sources
FROM (FROM delivered UNION ALL FROM history ANTI JOIN delivered USING (date))
GROUP BY date
