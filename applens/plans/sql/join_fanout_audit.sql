WITH keys AS (
  SELECT HS_CPF, 0 AS t FROM applicant_basic
UNION ALL
  SELECT HS_CPF, 1 AS t FROM applicant_income
UNION ALL
  SELECT HS_CPF, 2 AS t FROM applicant_employment
UNION ALL
  SELECT HS_CPF, 3 AS t FROM applicant_household
UNION ALL
  SELECT HS_CPF, 4 AS t FROM applicant_regional
),
counts AS (
  SELECT HS_CPF, count(*) FILTER (WHERE t = 0) AS in_basic, count(*) FILTER (WHERE t = 1) AS in_income, count(*) FILTER (WHERE t = 2) AS in_employment, count(*) FILTER (WHERE t = 3) AS in_household, count(*) FILTER (WHERE t = 4) AS in_regional
  FROM keys GROUP BY HS_CPF
)
SELECT HS_CPF, in_basic, in_income, in_employment, in_household, in_regional, in_basic * in_income * in_employment * in_household * in_regional AS joined_rows FROM counts WHERE in_basic > 0 AND in_income > 0 AND in_employment > 0 AND in_household > 0 AND in_regional > 0 AND (in_basic > 1 OR in_income > 1 OR in_employment > 1 OR in_household > 1 OR in_regional > 1)
