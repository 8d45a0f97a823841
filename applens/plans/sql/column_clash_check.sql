SELECT upper(column_name) AS column_name, list(DISTINCT table_name ORDER BY table_name) AS tables
FROM information_schema.columns
WHERE table_name IN ('applicant_basic', 'applicant_income', 'applicant_employment', 'applicant_household', 'applicant_regional') AND upper(column_name) <> 'HS_CPF'
GROUP BY upper(column_name)
HAVING count(DISTINCT table_name) > 1
