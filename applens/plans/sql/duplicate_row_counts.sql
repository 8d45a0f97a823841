SELECT 'applicant_basic' AS table_name, (SELECT count(*) FROM applicant_basic) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_basic)) AS distinct_rows,
  (SELECT count(*) FROM applicant_basic) - (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_basic)) AS repeated_rows,
  (SELECT count(DISTINCT HS_CPF) FROM applicant_basic) AS distinct_keys,
  (SELECT count(*) FROM (SELECT HS_CPF FROM (SELECT DISTINCT * FROM applicant_basic) GROUP BY HS_CPF HAVING count(*) >= 2)) AS versioned_keys
UNION ALL
SELECT 'applicant_income' AS table_name, (SELECT count(*) FROM applicant_income) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_income)) AS distinct_rows,
  (SELECT count(*) FROM applicant_income) - (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_income)) AS repeated_rows,
  (SELECT count(DISTINCT HS_CPF) FROM applicant_income) AS distinct_keys,
  (SELECT count(*) FROM (SELECT HS_CPF FROM (SELECT DISTINCT * FROM applicant_income) GROUP BY HS_CPF HAVING count(*) >= 2)) AS versioned_keys
UNION ALL
SELECT 'applicant_employment' AS table_name, (SELECT count(*) FROM applicant_employment) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_employment)) AS distinct_rows,
  (SELECT count(*) FROM applicant_employment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_employment)) AS repeated_rows,
  (SELECT count(DISTINCT HS_CPF) FROM applicant_employment) AS distinct_keys,
  (SELECT count(*) FROM (SELECT HS_CPF FROM (SELECT DISTINCT * FROM applicant_employment) GROUP BY HS_CPF HAVING count(*) >= 2)) AS versioned_keys
UNION ALL
SELECT 'applicant_household' AS table_name, (SELECT count(*) FROM applicant_household) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_household)) AS distinct_rows,
  (SELECT count(*) FROM applicant_household) - (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_household)) AS repeated_rows,
  (SELECT count(DISTINCT HS_CPF) FROM applicant_household) AS distinct_keys,
  (SELECT count(*) FROM (SELECT HS_CPF FROM (SELECT DISTINCT * FROM applicant_household) GROUP BY HS_CPF HAVING count(*) >= 2)) AS versioned_keys
UNION ALL
SELECT 'applicant_regional' AS table_name, (SELECT count(*) FROM applicant_regional) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_regional)) AS distinct_rows,
  (SELECT count(*) FROM applicant_regional) - (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_regional)) AS repeated_rows,
  (SELECT count(DISTINCT HS_CPF) FROM applicant_regional) AS distinct_keys,
  (SELECT count(*) FROM (SELECT HS_CPF FROM (SELECT DISTINCT * FROM applicant_regional) GROUP BY HS_CPF HAVING count(*) >= 2)) AS versioned_keys
