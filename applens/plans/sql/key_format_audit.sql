SELECT 'applicant_basic' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE NOT regexp_full_match(HS_CPF, '[0-9]{11}')) AS bad_keys,
  count(*) FILTER (WHERE regexp_full_match(HS_CPF, '[0-9]{1,10}')) AS short_keys,
  count(*) FILTER (WHERE regexp_matches(HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]|[\s\x{0B}\x{85}\p{Z}]$')) AS spaced_keys,
  count(*) FILTER (WHERE HS_CPF = '00000000000') AS zero_keys
FROM applicant_basic
UNION ALL
SELECT 'applicant_income' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE NOT regexp_full_match(HS_CPF, '[0-9]{11}')) AS bad_keys,
  count(*) FILTER (WHERE regexp_full_match(HS_CPF, '[0-9]{1,10}')) AS short_keys,
  count(*) FILTER (WHERE regexp_matches(HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]|[\s\x{0B}\x{85}\p{Z}]$')) AS spaced_keys,
  count(*) FILTER (WHERE HS_CPF = '00000000000') AS zero_keys
FROM applicant_income
UNION ALL
SELECT 'applicant_employment' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE NOT regexp_full_match(HS_CPF, '[0-9]{11}')) AS bad_keys,
  count(*) FILTER (WHERE regexp_full_match(HS_CPF, '[0-9]{1,10}')) AS short_keys,
  count(*) FILTER (WHERE regexp_matches(HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]|[\s\x{0B}\x{85}\p{Z}]$')) AS spaced_keys,
  count(*) FILTER (WHERE HS_CPF = '00000000000') AS zero_keys
FROM applicant_employment
UNION ALL
SELECT 'applicant_household' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE NOT regexp_full_match(HS_CPF, '[0-9]{11}')) AS bad_keys,
  count(*) FILTER (WHERE regexp_full_match(HS_CPF, '[0-9]{1,10}')) AS short_keys,
  count(*) FILTER (WHERE regexp_matches(HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]|[\s\x{0B}\x{85}\p{Z}]$')) AS spaced_keys,
  count(*) FILTER (WHERE HS_CPF = '00000000000') AS zero_keys
FROM applicant_household
UNION ALL
SELECT 'applicant_regional' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE NOT regexp_full_match(HS_CPF, '[0-9]{11}')) AS bad_keys,
  count(*) FILTER (WHERE regexp_full_match(HS_CPF, '[0-9]{1,10}')) AS short_keys,
  count(*) FILTER (WHERE regexp_matches(HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]|[\s\x{0B}\x{85}\p{Z}]$')) AS spaced_keys,
  count(*) FILTER (WHERE HS_CPF = '00000000000') AS zero_keys
FROM applicant_regional
