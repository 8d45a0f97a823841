WITH b AS (
  SELECT
    HS_CPF,
    CASE WHEN isfinite(TEMPOCPF) THEN TEMPOCPF END AS TEMPOCPF,
    CASE WHEN isfinite(DISTCENTROCIDADE) THEN DISTCENTROCIDADE END AS DISTCENTROCIDADE,
    CASE WHEN isfinite(DISTZONARISCO) THEN DISTZONARISCO END AS DISTZONARISCO,
    CASE WHEN isfinite(QTDENDERECO) THEN QTDENDERECO END AS QTDENDERECO,
    CASE WHEN isfinite(QTDEMAIL) THEN QTDEMAIL END AS QTDEMAIL,
    CASE WHEN isfinite(QTDCELULAR) THEN QTDCELULAR END AS QTDCELULAR,
    CASE WHEN isfinite(CELULARPROCON) THEN CELULARPROCON END AS CELULARPROCON,
    CASE WHEN isfinite(QTDFONEFIXO) THEN QTDFONEFIXO END AS QTDFONEFIXO,
    CASE WHEN isfinite(TELFIXOPROCON) THEN TELFIXOPROCON END AS TELFIXOPROCON,
    CASE WHEN isfinite(TARGET) THEN TARGET END AS TARGET,
    ORIENTACAO_SEXUAL,
    LOAD_TS_BASIC
  FROM (
    SELECT
      HS_CPF,
      TRY_CAST(NULLIF(regexp_extract(TEMPOCPF, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS TEMPOCPF,
      TRY_CAST(NULLIF(regexp_extract(DISTCENTROCIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS DISTCENTROCIDADE,
      TRY_CAST(NULLIF(regexp_extract(DISTZONARISCO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS DISTZONARISCO,
      TRY_CAST(NULLIF(regexp_extract(QTDENDERECO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDENDERECO,
      TRY_CAST(NULLIF(regexp_extract(QTDEMAIL, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDEMAIL,
      TRY_CAST(NULLIF(regexp_extract(QTDCELULAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDCELULAR,
      TRY_CAST(NULLIF(regexp_extract(CELULARPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS CELULARPROCON,
      TRY_CAST(NULLIF(regexp_extract(QTDFONEFIXO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDFONEFIXO,
      TRY_CAST(NULLIF(regexp_extract(TELFIXOPROCON, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS TELFIXOPROCON,
      TRY_CAST(NULLIF(regexp_extract(TARGET, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS TARGET,
      ORIENTACAO_SEXUAL,
      LOAD_TS_BASIC
    FROM applicant_basic
  )
)
SELECT column_name, count(v) AS n, avg(v) AS mean FROM (SELECT * FROM (SELECT TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET FROM b) UNPIVOT INCLUDE NULLS (v FOR column_name IN (TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET))) GROUP BY column_name
