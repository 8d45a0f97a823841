SELECT 'applicant_basic' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_basic)) AS rows_written
UNION ALL
SELECT 'applicant_income' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_income)) AS rows_written
UNION ALL
SELECT 'applicant_employment' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_employment)) AS rows_written
UNION ALL
SELECT 'applicant_household' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_household)) AS rows_written
UNION ALL
SELECT 'applicant_regional' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_regional)) AS rows_written
