-- Publish one year's run log as the view `schema_change_detection`.
SELECT * EXCLUDE (sheet_columns, year, month, day)
FROM audit_runs
WHERE starts_with("partition", 'year=2026')
