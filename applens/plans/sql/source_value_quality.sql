SELECT 'applicant_basic' AS table_name, 'TEMPOCPF' AS column_name, count(*) AS rows, count(*) FILTER (WHERE TEMPOCPF IS NULL) AS nulls, count(*) FILTER (WHERE TEMPOCPF IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(TEMPOCPF, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(TEMPOCPF, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(TEMPOCPF, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(TEMPOCPF, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(TEMPOCPF, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(TEMPOCPF, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_basic
UNION ALL
SELECT 'applicant_basic' AS table_name, 'DISTCENTROCIDADE' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DISTCENTROCIDADE IS NULL) AS nulls, count(*) FILTER (WHERE DISTCENTROCIDADE IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(DISTCENTROCIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(DISTCENTROCIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(DISTCENTROCIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(DISTCENTROCIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(DISTCENTROCIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(DISTCENTROCIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_basic
UNION ALL
SELECT 'applicant_basic' AS table_name, 'DISTZONARISCO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DISTZONARISCO IS NULL) AS nulls, count(*) FILTER (WHERE DISTZONARISCO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(DISTZONARISCO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(DISTZONARISCO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(DISTZONARISCO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(DISTZONARISCO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(DISTZONARISCO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(DISTZONARISCO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_basic
UNION ALL
SELECT 'applicant_basic' AS table_name, 'QTDENDERECO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDENDERECO IS NULL) AS nulls, count(*) FILTER (WHERE QTDENDERECO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDENDERECO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDENDERECO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDENDERECO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDENDERECO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDENDERECO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDENDERECO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_basic
UNION ALL
SELECT 'applicant_basic' AS table_name, 'QTDEMAIL' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDEMAIL IS NULL) AS nulls, count(*) FILTER (WHERE QTDEMAIL IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDEMAIL, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDEMAIL, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDEMAIL, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDEMAIL, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDEMAIL, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDEMAIL, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_basic
UNION ALL
SELECT 'applicant_basic' AS table_name, 'QTDCELULAR' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDCELULAR IS NULL) AS nulls, count(*) FILTER (WHERE QTDCELULAR IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDCELULAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDCELULAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDCELULAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDCELULAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDCELULAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDCELULAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_basic
UNION ALL
SELECT 'applicant_basic' AS table_name, 'CELULARPROCON' AS column_name, count(*) AS rows, count(*) FILTER (WHERE CELULARPROCON IS NULL) AS nulls, count(*) FILTER (WHERE CELULARPROCON IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(CELULARPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(CELULARPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(CELULARPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(CELULARPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(CELULARPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(CELULARPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_basic
UNION ALL
SELECT 'applicant_basic' AS table_name, 'QTDFONEFIXO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDFONEFIXO IS NULL) AS nulls, count(*) FILTER (WHERE QTDFONEFIXO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDFONEFIXO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDFONEFIXO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDFONEFIXO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDFONEFIXO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDFONEFIXO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDFONEFIXO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_basic
UNION ALL
SELECT 'applicant_basic' AS table_name, 'TELFIXOPROCON' AS column_name, count(*) AS rows, count(*) FILTER (WHERE TELFIXOPROCON IS NULL) AS nulls, count(*) FILTER (WHERE TELFIXOPROCON IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(TELFIXOPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(TELFIXOPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(TELFIXOPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(TELFIXOPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(TELFIXOPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(TELFIXOPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_basic
UNION ALL
SELECT 'applicant_basic' AS table_name, 'TARGET' AS column_name, count(*) AS rows, count(*) FILTER (WHERE TARGET IS NULL) AS nulls, count(*) FILTER (WHERE TARGET IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(TARGET, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(TARGET, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(TARGET, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(TARGET, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(TARGET, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(TARGET, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_basic
UNION ALL
SELECT 'applicant_income' AS table_name, 'ESTIMATIVARENDA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ESTIMATIVARENDA IS NULL) AS nulls, count(*) FILTER (WHERE ESTIMATIVARENDA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ESTIMATIVARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ESTIMATIVARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ESTIMATIVARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ESTIMATIVARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ESTIMATIVARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ESTIMATIVARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_income
UNION ALL
SELECT 'applicant_income' AS table_name, 'QTDDECLARACAOISENTA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDDECLARACAOISENTA IS NULL) AS nulls, count(*) FILTER (WHERE QTDDECLARACAOISENTA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOISENTA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOISENTA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOISENTA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOISENTA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOISENTA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOISENTA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_income
UNION ALL
SELECT 'applicant_income' AS table_name, 'QTDDECLARACAO10' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDDECLARACAO10 IS NULL) AS nulls, count(*) FILTER (WHERE QTDDECLARACAO10 IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAO10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAO10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAO10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAO10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAO10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAO10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_income
UNION ALL
SELECT 'applicant_income' AS table_name, 'QTDDECLARACAOREST10' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDDECLARACAOREST10 IS NULL) AS nulls, count(*) FILTER (WHERE QTDDECLARACAOREST10 IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOREST10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOREST10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOREST10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOREST10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOREST10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOREST10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_income
UNION ALL
SELECT 'applicant_income' AS table_name, 'QTDDECLARACAOPAGAR10' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDDECLARACAOPAGAR10 IS NULL) AS nulls, count(*) FILTER (WHERE QTDDECLARACAOPAGAR10 IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOPAGAR10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOPAGAR10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOPAGAR10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOPAGAR10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOPAGAR10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOPAGAR10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_income
UNION ALL
SELECT 'applicant_income' AS table_name, 'RESTITUICAOAGENCIAALTARENDA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE RESTITUICAOAGENCIAALTARENDA IS NULL) AS nulls, count(*) FILTER (WHERE RESTITUICAOAGENCIAALTARENDA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(RESTITUICAOAGENCIAALTARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(RESTITUICAOAGENCIAALTARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(RESTITUICAOAGENCIAALTARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(RESTITUICAOAGENCIAALTARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(RESTITUICAOAGENCIAALTARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(RESTITUICAOAGENCIAALTARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_income
UNION ALL
SELECT 'applicant_income' AS table_name, 'BOLSAFAMILIA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BOLSAFAMILIA IS NULL) AS nulls, count(*) FILTER (WHERE BOLSAFAMILIA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_income
UNION ALL
SELECT 'applicant_income' AS table_name, 'ANOSULTIMARESTITUICAO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ANOSULTIMARESTITUICAO IS NULL) AS nulls, count(*) FILTER (WHERE ANOSULTIMARESTITUICAO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ANOSULTIMARESTITUICAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ANOSULTIMARESTITUICAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ANOSULTIMARESTITUICAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ANOSULTIMARESTITUICAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ANOSULTIMARESTITUICAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ANOSULTIMARESTITUICAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_income
UNION ALL
SELECT 'applicant_income' AS table_name, 'ANOSULTIMADECLARACAO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ANOSULTIMADECLARACAO IS NULL) AS nulls, count(*) FILTER (WHERE ANOSULTIMADECLARACAO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_income
UNION ALL
SELECT 'applicant_income' AS table_name, 'ANOSULTIMADECLARACAOPAGAR' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ANOSULTIMADECLARACAOPAGAR IS NULL) AS nulls, count(*) FILTER (WHERE ANOSULTIMADECLARACAOPAGAR IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAOPAGAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAOPAGAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAOPAGAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAOPAGAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAOPAGAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAOPAGAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_income
UNION ALL
SELECT 'applicant_employment' AS table_name, 'INDICEEMPREGO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE INDICEEMPREGO IS NULL) AS nulls, count(*) FILTER (WHERE INDICEEMPREGO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(INDICEEMPREGO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(INDICEEMPREGO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(INDICEEMPREGO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(INDICEEMPREGO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(INDICEEMPREGO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(INDICEEMPREGO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_employment
UNION ALL
SELECT 'applicant_employment' AS table_name, 'PORTEEMPREGADOR' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PORTEEMPREGADOR IS NULL) AS nulls, count(*) FILTER (WHERE PORTEEMPREGADOR IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PORTEEMPREGADOR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PORTEEMPREGADOR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PORTEEMPREGADOR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PORTEEMPREGADOR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PORTEEMPREGADOR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PORTEEMPREGADOR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_employment
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SOCIOEMPRESA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE SOCIOEMPRESA IS NULL) AS nulls, count(*) FILTER (WHERE SOCIOEMPRESA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SOCIOEMPRESA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SOCIOEMPRESA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SOCIOEMPRESA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SOCIOEMPRESA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SOCIOEMPRESA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SOCIOEMPRESA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_employment
UNION ALL
SELECT 'applicant_employment' AS table_name, 'FUNCIONARIOPUBLICO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE FUNCIONARIOPUBLICO IS NULL) AS nulls, count(*) FILTER (WHERE FUNCIONARIOPUBLICO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_employment
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SEGMENTACAO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE SEGMENTACAO IS NULL) AS nulls, count(*) FILTER (WHERE SEGMENTACAO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_employment
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SEGMENTACAOCOBRANCA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE SEGMENTACAOCOBRANCA IS NULL) AS nulls, count(*) FILTER (WHERE SEGMENTACAOCOBRANCA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOCOBRANCA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOCOBRANCA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOCOBRANCA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOCOBRANCA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOCOBRANCA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOCOBRANCA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_employment
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SEGMENTACAOECOM' AS column_name, count(*) AS rows, count(*) FILTER (WHERE SEGMENTACAOECOM IS NULL) AS nulls, count(*) FILTER (WHERE SEGMENTACAOECOM IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_employment
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SEGMENTACAOFIN' AS column_name, count(*) AS rows, count(*) FILTER (WHERE SEGMENTACAOFIN IS NULL) AS nulls, count(*) FILTER (WHERE SEGMENTACAOFIN IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFIN, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFIN, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFIN, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFIN, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFIN, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFIN, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_employment
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SEGMENTACAOTELECOM' AS column_name, count(*) AS rows, count(*) FILTER (WHERE SEGMENTACAOTELECOM IS NULL) AS nulls, count(*) FILTER (WHERE SEGMENTACAOTELECOM IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOTELECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOTELECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOTELECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOTELECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOTELECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOTELECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_employment
UNION ALL
SELECT 'applicant_household' AS table_name, 'QTDPESSOASCASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDPESSOASCASA IS NULL) AS nulls, count(*) FILTER (WHERE QTDPESSOASCASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDPESSOASCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDPESSOASCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDPESSOASCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDPESSOASCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDPESSOASCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDPESSOASCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'MENORRENDACASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE MENORRENDACASA IS NULL) AS nulls, count(*) FILTER (WHERE MENORRENDACASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MENORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MENORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MENORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MENORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MENORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MENORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'MAIORRENDACASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE MAIORRENDACASA IS NULL) AS nulls, count(*) FILTER (WHERE MAIORRENDACASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MAIORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MAIORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MAIORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MAIORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MAIORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MAIORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'MEDIARENDACASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE MEDIARENDACASA IS NULL) AS nulls, count(*) FILTER (WHERE MEDIARENDACASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MEDIARENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MEDIARENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MEDIARENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MEDIARENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MEDIARENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MEDIARENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'MAIORIDADECASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE MAIORIDADECASA IS NULL) AS nulls, count(*) FILTER (WHERE MAIORIDADECASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MAIORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MAIORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MAIORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MAIORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MAIORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MAIORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'MENORIDADECASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE MENORIDADECASA IS NULL) AS nulls, count(*) FILTER (WHERE MENORIDADECASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MENORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MENORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MENORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MENORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MENORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MENORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'MEDIAIDADECASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE MEDIAIDADECASA IS NULL) AS nulls, count(*) FILTER (WHERE MEDIAIDADECASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MEDIAIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MEDIAIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MEDIAIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MEDIAIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MEDIAIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MEDIAIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'INDICMENORDEIDADE' AS column_name, count(*) AS rows, count(*) FILTER (WHERE INDICMENORDEIDADE IS NULL) AS nulls, count(*) FILTER (WHERE INDICMENORDEIDADE IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(INDICMENORDEIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(INDICMENORDEIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(INDICMENORDEIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(INDICMENORDEIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(INDICMENORDEIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(INDICMENORDEIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'COBRANCABAIXOCASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE COBRANCABAIXOCASA IS NULL) AS nulls, count(*) FILTER (WHERE COBRANCABAIXOCASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(COBRANCABAIXOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(COBRANCABAIXOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(COBRANCABAIXOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(COBRANCABAIXOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(COBRANCABAIXOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(COBRANCABAIXOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'COBRANCAMEDIOCASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE COBRANCAMEDIOCASA IS NULL) AS nulls, count(*) FILTER (WHERE COBRANCAMEDIOCASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(COBRANCAMEDIOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(COBRANCAMEDIOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(COBRANCAMEDIOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(COBRANCAMEDIOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(COBRANCAMEDIOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(COBRANCAMEDIOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'COBRANCAALTACASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE COBRANCAALTACASA IS NULL) AS nulls, count(*) FILTER (WHERE COBRANCAALTACASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(COBRANCAALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(COBRANCAALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(COBRANCAALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(COBRANCAALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(COBRANCAALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(COBRANCAALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'SEGMENTACAOFINBAIXACASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE SEGMENTACAOFINBAIXACASA IS NULL) AS nulls, count(*) FILTER (WHERE SEGMENTACAOFINBAIXACASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINBAIXACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINBAIXACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINBAIXACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINBAIXACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINBAIXACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINBAIXACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'SEGMENTACAOFINMEDIACASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE SEGMENTACAOFINMEDIACASA IS NULL) AS nulls, count(*) FILTER (WHERE SEGMENTACAOFINMEDIACASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINMEDIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINMEDIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINMEDIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINMEDIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINMEDIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINMEDIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'SEGMENTACAOALTACASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE SEGMENTACAOALTACASA IS NULL) AS nulls, count(*) FILTER (WHERE SEGMENTACAOALTACASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'BOLSAFAMILIACASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BOLSAFAMILIACASA IS NULL) AS nulls, count(*) FILTER (WHERE BOLSAFAMILIACASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_household' AS table_name, 'FUNCIONARIOPUBLICOCASA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE FUNCIONARIOPUBLICOCASA IS NULL) AS nulls, count(*) FILTER (WHERE FUNCIONARIOPUBLICOCASA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_household
UNION ALL
SELECT 'applicant_regional' AS table_name, 'IDADEMEDIACEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE IDADEMEDIACEP IS NULL) AS nulls, count(*) FILTER (WHERE IDADEMEDIACEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(IDADEMEDIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(IDADEMEDIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(IDADEMEDIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(IDADEMEDIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(IDADEMEDIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(IDADEMEDIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTMASCCEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTMASCCEP IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTMASCCEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTMASCCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTMASCCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTMASCCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTMASCCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTMASCCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTMASCCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTFEMCEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTFEMCEP IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTFEMCEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTFEMCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTFEMCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTFEMCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTFEMCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTFEMCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTFEMCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTANALFABETOCEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTANALFABETOCEP IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTANALFABETOCEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTANALFABETOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTANALFABETOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTANALFABETOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTANALFABETOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTANALFABETOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTANALFABETOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTPRIMARIOCEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTPRIMARIOCEP IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTPRIMARIOCEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTPRIMARIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTPRIMARIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTPRIMARIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTPRIMARIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTPRIMARIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTPRIMARIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTFUNDAMENTALCEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTFUNDAMENTALCEP IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTFUNDAMENTALCEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTFUNDAMENTALCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTFUNDAMENTALCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTFUNDAMENTALCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTFUNDAMENTALCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTFUNDAMENTALCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTFUNDAMENTALCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTMEDIOCEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTMEDIOCEP IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTMEDIOCEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTMEDIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTMEDIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTMEDIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTMEDIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTMEDIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTMEDIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTSUPERIORCEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTSUPERIORCEP IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTSUPERIORCEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTSUPERIORCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTSUPERIORCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTSUPERIORCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTSUPERIORCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTSUPERIORCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTSUPERIORCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTMESTRADOCEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTMESTRADOCEP IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTMESTRADOCEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTMESTRADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTMESTRADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTMESTRADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTMESTRADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTMESTRADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTMESTRADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTDOUTORADOCEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTDOUTORADOCEP IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTDOUTORADOCEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTDOUTORADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTDOUTORADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTDOUTORADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTDOUTORADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTDOUTORADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTDOUTORADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTBOLSAFAMILIACEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTBOLSAFAMILIACEP IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTBOLSAFAMILIACEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTBOLSAFAMILIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTBOLSAFAMILIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTBOLSAFAMILIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTBOLSAFAMILIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTBOLSAFAMILIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTBOLSAFAMILIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTFUNCIONARIOPUBLICOCEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTFUNCIONARIOPUBLICOCEP IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTFUNCIONARIOPUBLICOCEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTFUNCIONARIOPUBLICOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTFUNCIONARIOPUBLICOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTFUNCIONARIOPUBLICOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTFUNCIONARIOPUBLICOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTFUNCIONARIOPUBLICOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTFUNCIONARIOPUBLICOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'MEDIARENDACEP' AS column_name, count(*) AS rows, count(*) FILTER (WHERE MEDIARENDACEP IS NULL) AS nulls, count(*) FILTER (WHERE MEDIARENDACEP IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MEDIARENDACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MEDIARENDACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MEDIARENDACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MEDIARENDACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(MEDIARENDACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(MEDIARENDACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PIBMUNICIPIO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PIBMUNICIPIO IS NULL) AS nulls, count(*) FILTER (WHERE PIBMUNICIPIO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PIBMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PIBMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PIBMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PIBMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PIBMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PIBMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'QTDUTILITARIOMUNICIPIO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDUTILITARIOMUNICIPIO IS NULL) AS nulls, count(*) FILTER (WHERE QTDUTILITARIOMUNICIPIO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDUTILITARIOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDUTILITARIOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDUTILITARIOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDUTILITARIOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDUTILITARIOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDUTILITARIOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'QTDAUTOMOVELMUNICIPIO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDAUTOMOVELMUNICIPIO IS NULL) AS nulls, count(*) FILTER (WHERE QTDAUTOMOVELMUNICIPIO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDAUTOMOVELMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDAUTOMOVELMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDAUTOMOVELMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDAUTOMOVELMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDAUTOMOVELMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDAUTOMOVELMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'QTDCAMINHAOMUNICIPIO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDCAMINHAOMUNICIPIO IS NULL) AS nulls, count(*) FILTER (WHERE QTDCAMINHAOMUNICIPIO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDCAMINHAOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDCAMINHAOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDCAMINHAOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDCAMINHAOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDCAMINHAOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDCAMINHAOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'QTDCAMINHONETEMUNICIPIO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDCAMINHONETEMUNICIPIO IS NULL) AS nulls, count(*) FILTER (WHERE QTDCAMINHONETEMUNICIPIO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDCAMINHONETEMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDCAMINHONETEMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDCAMINHONETEMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDCAMINHONETEMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDCAMINHONETEMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDCAMINHONETEMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'QTDMOTOMUNICIPIO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE QTDMOTOMUNICIPIO IS NULL) AS nulls, count(*) FILTER (WHERE QTDMOTOMUNICIPIO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDMOTOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDMOTOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDMOTOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDMOTOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(QTDMOTOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(QTDMOTOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTPOPZONAURBANA' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PERCENTPOPZONAURBANA IS NULL) AS nulls, count(*) FILTER (WHERE PERCENTPOPZONAURBANA IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTPOPZONAURBANA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTPOPZONAURBANA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTPOPZONAURBANA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTPOPZONAURBANA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(PERCENTPOPZONAURBANA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(PERCENTPOPZONAURBANA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
UNION ALL
SELECT 'applicant_regional' AS table_name, 'IDHMUNICIPIO' AS column_name, count(*) AS rows, count(*) FILTER (WHERE IDHMUNICIPIO IS NULL) AS nulls, count(*) FILTER (WHERE IDHMUNICIPIO IS NOT NULL AND (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(IDHMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(IDHMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) IS NULL) AS unparseable, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(IDHMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(IDHMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) < 0) AS negatives, count(*) FILTER (WHERE (CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(IDHMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(IDHMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) END) = 0) AS zeros FROM applicant_regional
