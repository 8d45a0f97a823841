SELECT CAST(timezone('UTC', LOAD_TS_BASIC) AS DATE) AS load_date, count(*) AS rows, count(DISTINCT HS_CPF) AS distinct_keys
FROM applicant_basic GROUP BY 1
