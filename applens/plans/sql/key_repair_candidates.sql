SELECT 'applicant_income' AS table_name, count(*) AS malformed_keys,
  count(*) FILTER (WHERE found) AS repairable_keys,
  coalesce(sum(rows) FILTER (WHERE found), 0)::BIGINT AS repairable_rows
FROM (
  SELECT k.HS_CPF, k.rows, coalesce(CASE WHEN regexp_full_match(regexp_replace(k.HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[0-9]{1,11}')
    THEN lpad(regexp_replace(k.HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 11, '0') END IN (SELECT HS_CPF FROM applicant_basic), false) AS found
  FROM (SELECT HS_CPF, count(*) AS rows FROM applicant_income WHERE NOT regexp_full_match(HS_CPF, '[0-9]{11}') GROUP BY HS_CPF) k
)
UNION ALL
SELECT 'applicant_employment' AS table_name, count(*) AS malformed_keys,
  count(*) FILTER (WHERE found) AS repairable_keys,
  coalesce(sum(rows) FILTER (WHERE found), 0)::BIGINT AS repairable_rows
FROM (
  SELECT k.HS_CPF, k.rows, coalesce(CASE WHEN regexp_full_match(regexp_replace(k.HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[0-9]{1,11}')
    THEN lpad(regexp_replace(k.HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 11, '0') END IN (SELECT HS_CPF FROM applicant_basic), false) AS found
  FROM (SELECT HS_CPF, count(*) AS rows FROM applicant_employment WHERE NOT regexp_full_match(HS_CPF, '[0-9]{11}') GROUP BY HS_CPF) k
)
UNION ALL
SELECT 'applicant_household' AS table_name, count(*) AS malformed_keys,
  count(*) FILTER (WHERE found) AS repairable_keys,
  coalesce(sum(rows) FILTER (WHERE found), 0)::BIGINT AS repairable_rows
FROM (
  SELECT k.HS_CPF, k.rows, coalesce(CASE WHEN regexp_full_match(regexp_replace(k.HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[0-9]{1,11}')
    THEN lpad(regexp_replace(k.HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 11, '0') END IN (SELECT HS_CPF FROM applicant_basic), false) AS found
  FROM (SELECT HS_CPF, count(*) AS rows FROM applicant_household WHERE NOT regexp_full_match(HS_CPF, '[0-9]{11}') GROUP BY HS_CPF) k
)
UNION ALL
SELECT 'applicant_regional' AS table_name, count(*) AS malformed_keys,
  count(*) FILTER (WHERE found) AS repairable_keys,
  coalesce(sum(rows) FILTER (WHERE found), 0)::BIGINT AS repairable_rows
FROM (
  SELECT k.HS_CPF, k.rows, coalesce(CASE WHEN regexp_full_match(regexp_replace(k.HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[0-9]{1,11}')
    THEN lpad(regexp_replace(k.HS_CPF, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 11, '0') END IN (SELECT HS_CPF FROM applicant_basic), false) AS found
  FROM (SELECT HS_CPF, count(*) AS rows FROM applicant_regional WHERE NOT regexp_full_match(HS_CPF, '[0-9]{11}') GROUP BY HS_CPF) k
)
