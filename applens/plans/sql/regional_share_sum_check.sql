WITH r AS (
  SELECT
    HS_CPF,
    CASE WHEN isfinite(IDADEMEDIACEP) THEN IDADEMEDIACEP END AS IDADEMEDIACEP,
    CASE WHEN isfinite(PERCENTMASCCEP) THEN PERCENTMASCCEP END AS PERCENTMASCCEP,
    CASE WHEN isfinite(PERCENTFEMCEP) THEN PERCENTFEMCEP END AS PERCENTFEMCEP,
    CASE WHEN isfinite(PERCENTANALFABETOCEP) THEN PERCENTANALFABETOCEP END AS PERCENTANALFABETOCEP,
    CASE WHEN isfinite(PERCENTPRIMARIOCEP) THEN PERCENTPRIMARIOCEP END AS PERCENTPRIMARIOCEP,
    CASE WHEN isfinite(PERCENTFUNDAMENTALCEP) THEN PERCENTFUNDAMENTALCEP END AS PERCENTFUNDAMENTALCEP,
    CASE WHEN isfinite(PERCENTMEDIOCEP) THEN PERCENTMEDIOCEP END AS PERCENTMEDIOCEP,
    CASE WHEN isfinite(PERCENTSUPERIORCEP) THEN PERCENTSUPERIORCEP END AS PERCENTSUPERIORCEP,
    CASE WHEN isfinite(PERCENTMESTRADOCEP) THEN PERCENTMESTRADOCEP END AS PERCENTMESTRADOCEP,
    CASE WHEN isfinite(PERCENTDOUTORADOCEP) THEN PERCENTDOUTORADOCEP END AS PERCENTDOUTORADOCEP,
    CASE WHEN isfinite(PERCENTBOLSAFAMILIACEP) THEN PERCENTBOLSAFAMILIACEP END AS PERCENTBOLSAFAMILIACEP,
    CASE WHEN isfinite(PERCENTFUNCIONARIOPUBLICOCEP) THEN PERCENTFUNCIONARIOPUBLICOCEP END AS PERCENTFUNCIONARIOPUBLICOCEP,
    CASE WHEN isfinite(MEDIARENDACEP) THEN MEDIARENDACEP END AS MEDIARENDACEP,
    CASE WHEN isfinite(PIBMUNICIPIO) THEN PIBMUNICIPIO END AS PIBMUNICIPIO,
    CASE WHEN isfinite(QTDUTILITARIOMUNICIPIO) THEN QTDUTILITARIOMUNICIPIO END AS QTDUTILITARIOMUNICIPIO,
    CASE WHEN isfinite(QTDAUTOMOVELMUNICIPIO) THEN QTDAUTOMOVELMUNICIPIO END AS QTDAUTOMOVELMUNICIPIO,
    CASE WHEN isfinite(QTDCAMINHAOMUNICIPIO) THEN QTDCAMINHAOMUNICIPIO END AS QTDCAMINHAOMUNICIPIO,
    CASE WHEN isfinite(QTDCAMINHONETEMUNICIPIO) THEN QTDCAMINHONETEMUNICIPIO END AS QTDCAMINHONETEMUNICIPIO,
    CASE WHEN isfinite(QTDMOTOMUNICIPIO) THEN QTDMOTOMUNICIPIO END AS QTDMOTOMUNICIPIO,
    CASE WHEN isfinite(PERCENTPOPZONAURBANA) THEN PERCENTPOPZONAURBANA END AS PERCENTPOPZONAURBANA,
    CASE WHEN isfinite(IDHMUNICIPIO) THEN IDHMUNICIPIO END AS IDHMUNICIPIO,
    LOAD_TS_REGIONAL
  FROM (
    SELECT
      HS_CPF,
      TRY_CAST(NULLIF(regexp_extract(IDADEMEDIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS IDADEMEDIACEP,
      TRY_CAST(NULLIF(regexp_extract(PERCENTMASCCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTMASCCEP,
      TRY_CAST(NULLIF(regexp_extract(PERCENTFEMCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTFEMCEP,
      TRY_CAST(NULLIF(regexp_extract(PERCENTANALFABETOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTANALFABETOCEP,
      TRY_CAST(NULLIF(regexp_extract(PERCENTPRIMARIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTPRIMARIOCEP,
      TRY_CAST(NULLIF(regexp_extract(PERCENTFUNDAMENTALCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTFUNDAMENTALCEP,
      TRY_CAST(NULLIF(regexp_extract(PERCENTMEDIOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTMEDIOCEP,
      TRY_CAST(NULLIF(regexp_extract(PERCENTSUPERIORCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTSUPERIORCEP,
      TRY_CAST(NULLIF(regexp_extract(PERCENTMESTRADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTMESTRADOCEP,
      TRY_CAST(NULLIF(regexp_extract(PERCENTDOUTORADOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTDOUTORADOCEP,
      TRY_CAST(NULLIF(regexp_extract(PERCENTBOLSAFAMILIACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTBOLSAFAMILIACEP,
      TRY_CAST(NULLIF(regexp_extract(PERCENTFUNCIONARIOPUBLICOCEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTFUNCIONARIOPUBLICOCEP,
      TRY_CAST(NULLIF(regexp_extract(MEDIARENDACEP, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS MEDIARENDACEP,
      TRY_CAST(NULLIF(regexp_extract(PIBMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PIBMUNICIPIO,
      TRY_CAST(NULLIF(regexp_extract(QTDUTILITARIOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDUTILITARIOMUNICIPIO,
      TRY_CAST(NULLIF(regexp_extract(QTDAUTOMOVELMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDAUTOMOVELMUNICIPIO,
      TRY_CAST(NULLIF(regexp_extract(QTDCAMINHAOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDCAMINHAOMUNICIPIO,
      TRY_CAST(NULLIF(regexp_extract(QTDCAMINHONETEMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDCAMINHONETEMUNICIPIO,
      TRY_CAST(NULLIF(regexp_extract(QTDMOTOMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDMOTOMUNICIPIO,
      TRY_CAST(NULLIF(regexp_extract(PERCENTPOPZONAURBANA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PERCENTPOPZONAURBANA,
      TRY_CAST(NULLIF(regexp_extract(IDHMUNICIPIO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS IDHMUNICIPIO,
      LOAD_TS_REGIONAL
    FROM applicant_regional
  )
)
SELECT HS_CPF, gender_sum, education_sum, LOAD_TS_REGIONAL FROM (
  SELECT HS_CPF, PERCENTMASCCEP + PERCENTFEMCEP AS gender_sum, PERCENTANALFABETOCEP + PERCENTPRIMARIOCEP + PERCENTFUNDAMENTALCEP + PERCENTMEDIOCEP + PERCENTSUPERIORCEP + PERCENTMESTRADOCEP + PERCENTDOUTORADOCEP AS education_sum, LOAD_TS_REGIONAL FROM r
)
WHERE coalesce(abs(gender_sum - 100) > 0.5, false) OR coalesce(abs(education_sum - 100) > 0.5, false)
