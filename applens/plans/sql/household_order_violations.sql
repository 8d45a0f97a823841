WITH h AS (
  SELECT
    HS_CPF,
    CASE WHEN isfinite(QTDPESSOASCASA) THEN QTDPESSOASCASA END AS QTDPESSOASCASA,
    CASE WHEN isfinite(MENORRENDACASA) THEN MENORRENDACASA END AS MENORRENDACASA,
    CASE WHEN isfinite(MAIORRENDACASA) THEN MAIORRENDACASA END AS MAIORRENDACASA,
    CASE WHEN isfinite(MEDIARENDACASA) THEN MEDIARENDACASA END AS MEDIARENDACASA,
    CASE WHEN isfinite(MAIORIDADECASA) THEN MAIORIDADECASA END AS MAIORIDADECASA,
    CASE WHEN isfinite(MENORIDADECASA) THEN MENORIDADECASA END AS MENORIDADECASA,
    CASE WHEN isfinite(MEDIAIDADECASA) THEN MEDIAIDADECASA END AS MEDIAIDADECASA,
    CASE WHEN isfinite(INDICMENORDEIDADE) THEN INDICMENORDEIDADE END AS INDICMENORDEIDADE,
    CASE WHEN isfinite(COBRANCABAIXOCASA) THEN COBRANCABAIXOCASA END AS COBRANCABAIXOCASA,
    CASE WHEN isfinite(COBRANCAMEDIOCASA) THEN COBRANCAMEDIOCASA END AS COBRANCAMEDIOCASA,
    CASE WHEN isfinite(COBRANCAALTACASA) THEN COBRANCAALTACASA END AS COBRANCAALTACASA,
    CASE WHEN isfinite(SEGMENTACAOFINBAIXACASA) THEN SEGMENTACAOFINBAIXACASA END AS SEGMENTACAOFINBAIXACASA,
    CASE WHEN isfinite(SEGMENTACAOFINMEDIACASA) THEN SEGMENTACAOFINMEDIACASA END AS SEGMENTACAOFINMEDIACASA,
    CASE WHEN isfinite(SEGMENTACAOALTACASA) THEN SEGMENTACAOALTACASA END AS SEGMENTACAOALTACASA,
    CASE WHEN isfinite(BOLSAFAMILIACASA) THEN BOLSAFAMILIACASA END AS BOLSAFAMILIACASA,
    CASE WHEN isfinite(FUNCIONARIOPUBLICOCASA) THEN FUNCIONARIOPUBLICOCASA END AS FUNCIONARIOPUBLICOCASA,
    LOAD_TS_HOUSEHOLD
  FROM (
    SELECT
      HS_CPF,
      TRY_CAST(NULLIF(regexp_extract(QTDPESSOASCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDPESSOASCASA,
      TRY_CAST(NULLIF(regexp_extract(MENORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS MENORRENDACASA,
      TRY_CAST(NULLIF(regexp_extract(MAIORRENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS MAIORRENDACASA,
      TRY_CAST(NULLIF(regexp_extract(MEDIARENDACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS MEDIARENDACASA,
      TRY_CAST(NULLIF(regexp_extract(MAIORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS MAIORIDADECASA,
      TRY_CAST(NULLIF(regexp_extract(MENORIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS MENORIDADECASA,
      TRY_CAST(NULLIF(regexp_extract(MEDIAIDADECASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS MEDIAIDADECASA,
      TRY_CAST(NULLIF(regexp_extract(INDICMENORDEIDADE, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS INDICMENORDEIDADE,
      TRY_CAST(NULLIF(regexp_extract(COBRANCABAIXOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS COBRANCABAIXOCASA,
      TRY_CAST(NULLIF(regexp_extract(COBRANCAMEDIOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS COBRANCAMEDIOCASA,
      TRY_CAST(NULLIF(regexp_extract(COBRANCAALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS COBRANCAALTACASA,
      TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINBAIXACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS SEGMENTACAOFINBAIXACASA,
      TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFINMEDIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS SEGMENTACAOFINMEDIACASA,
      TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOALTACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS SEGMENTACAOALTACASA,
      TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIACASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS BOLSAFAMILIACASA,
      TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICOCASA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS FUNCIONARIOPUBLICOCASA,
      LOAD_TS_HOUSEHOLD
    FROM applicant_household
  )
)
SELECT HS_CPF, MENORRENDACASA, MEDIARENDACASA, MAIORRENDACASA, MENORIDADECASA, MEDIAIDADECASA, MAIORIDADECASA, LOAD_TS_HOUSEHOLD
FROM h
WHERE coalesce(MENORRENDACASA > MEDIARENDACASA, false) OR coalesce(MEDIARENDACASA > MAIORRENDACASA, false)
   OR coalesce(MENORIDADECASA > MEDIAIDADECASA, false) OR coalesce(MEDIAIDADECASA > MAIORIDADECASA, false)
