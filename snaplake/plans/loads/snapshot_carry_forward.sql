-- Store full daily snapshots from runs that skip unchanged workbooks.
WITH feed AS (SELECT *, timezone('UTC', processed_at)::DATE AS delivered FROM roster_feed)
SELECT strftime(date, '%Y') AS year, strftime(date, '%m') AS month, strftime(date, '%d') AS day,
       row_id, source, sheet, s_no, names, skill_set, domain, doj, delivered < date AS carried
FROM (SELECT DISTINCT delivered AS date FROM feed) JOIN feed ON delivered <= date
QUALIFY processed_at = max(processed_at) OVER (PARTITION BY date, source, sheet)
