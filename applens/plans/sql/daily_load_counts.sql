SELECT 'applicant_basic' AS table_name, CAST(timezone('UTC', LOAD_TS_BASIC) AS DATE) AS load_date, count(*) AS rows, count(DISTINCT HS_CPF) AS distinct_keys
FROM applicant_basic GROUP BY 2
UNION ALL
SELECT 'applicant_income' AS table_name, CAST(timezone('UTC', LOAD_TS_INCOME) AS DATE) AS load_date, count(*) AS rows, count(DISTINCT HS_CPF) AS distinct_keys
FROM applicant_income GROUP BY 2
UNION ALL
SELECT 'applicant_employment' AS table_name, CAST(timezone('UTC', LOAD_TS_EMPLOYMENT) AS DATE) AS load_date, count(*) AS rows, count(DISTINCT HS_CPF) AS distinct_keys
FROM applicant_employment GROUP BY 2
UNION ALL
SELECT 'applicant_household' AS table_name, CAST(timezone('UTC', LOAD_TS_HOUSEHOLD) AS DATE) AS load_date, count(*) AS rows, count(DISTINCT HS_CPF) AS distinct_keys
FROM applicant_household GROUP BY 2
UNION ALL
SELECT 'applicant_regional' AS table_name, CAST(timezone('UTC', LOAD_TS_REGIONAL) AS DATE) AS load_date, count(*) AS rows, count(DISTINCT HS_CPF) AS distinct_keys
FROM applicant_regional GROUP BY 2
