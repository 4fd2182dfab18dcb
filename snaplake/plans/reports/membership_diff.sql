-- List joiners and leavers between two days together.
WITH earlier AS (FROM roster WHERE s_no IS NOT NULL AND year || month || day = '20260622'),
later AS (FROM roster WHERE s_no IS NOT NULL AND year || month || day = '20260624')
SELECT s_no, names AS member_name, domain, 'ONBOARDED' AS status
FROM later ANTI JOIN earlier USING (s_no)
UNION ALL
SELECT s_no, names, domain, 'OFFBOARDED'
FROM earlier ANTI JOIN later USING (s_no)
ORDER BY status, s_no
