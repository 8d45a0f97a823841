{applicant_rows}
SELECT (SELECT count(*) FROM raw) AS raw_rows, (SELECT count(*) FROM clean) AS clean_rows,
  (SELECT count(DISTINCT HS_CPF) FROM raw) AS raw_keys, (SELECT count(DISTINCT HS_CPF) FROM clean) AS clean_keys
