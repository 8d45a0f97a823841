SELECT 'applicant_basic' AS table_name, count(*) AS rows_read, CAST(0 AS BIGINT) AS mismatches FROM applicant_basic
UNION ALL
SELECT 'applicant_income' AS table_name, count(*) AS rows_read, CAST(0 AS BIGINT) AS mismatches FROM applicant_income
UNION ALL
SELECT 'applicant_employment' AS table_name, count(*) AS rows_read, CAST(0 AS BIGINT) AS mismatches FROM applicant_employment
UNION ALL
SELECT 'applicant_household' AS table_name, count(*) AS rows_read, CAST(0 AS BIGINT) AS mismatches FROM applicant_household
UNION ALL
SELECT 'applicant_regional' AS table_name, count(*) AS rows_read, CAST(0 AS BIGINT) AS mismatches FROM applicant_regional
