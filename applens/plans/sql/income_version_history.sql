WITH versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HS_CPF, LOAD_TS_INCOME ORDER BY ESTIMATIVARENDA ASC NULLS FIRST, QTDDECLARACAOISENTA ASC NULLS FIRST, QTDDECLARACAO10 ASC NULLS FIRST, QTDDECLARACAOREST10 ASC NULLS FIRST, QTDDECLARACAOPAGAR10 ASC NULLS FIRST, RESTITUICAOAGENCIAALTARENDA ASC NULLS FIRST, BOLSAFAMILIA ASC NULLS FIRST, ANOSULTIMARESTITUICAO ASC NULLS FIRST, ANOSULTIMADECLARACAO ASC NULLS FIRST, ANOSULTIMADECLARACAOPAGAR ASC NULLS FIRST) AS rn
    FROM applicant_income
  ) WHERE rn = 1
)
SELECT HS_CPF, CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ESTIMATIVARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ESTIMATIVARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END AS ESTIMATIVARENDA, LOAD_TS_INCOME AS valid_from,
  lead(LOAD_TS_INCOME) OVER (PARTITION BY HS_CPF ORDER BY LOAD_TS_INCOME) AS valid_to,
  lead(LOAD_TS_INCOME) OVER (PARTITION BY HS_CPF ORDER BY LOAD_TS_INCOME) IS NULL AS is_current
FROM versions
