-- Check that two days both have data.
SELECT 'Column structure check' AS check_type,
       CASE WHEN count(*) FILTER (year || month || day = '20260622') = 0 THEN 'No previous data'
            WHEN count(*) FILTER (year || month || day = '20260623') = 0 THEN 'No current data'
            ELSE 'Run ETL validation report for column details' END AS result
FROM roster
