WITH
b AS (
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
),
i AS (
  SELECT
    HS_CPF,
    CASE WHEN isfinite(ESTIMATIVARENDA) THEN ESTIMATIVARENDA END AS ESTIMATIVARENDA,
    CASE WHEN isfinite(QTDDECLARACAOISENTA) THEN QTDDECLARACAOISENTA END AS QTDDECLARACAOISENTA,
    CASE WHEN isfinite(QTDDECLARACAO10) THEN QTDDECLARACAO10 END AS QTDDECLARACAO10,
    CASE WHEN isfinite(QTDDECLARACAOREST10) THEN QTDDECLARACAOREST10 END AS QTDDECLARACAOREST10,
    CASE WHEN isfinite(QTDDECLARACAOPAGAR10) THEN QTDDECLARACAOPAGAR10 END AS QTDDECLARACAOPAGAR10,
    CASE WHEN isfinite(RESTITUICAOAGENCIAALTARENDA) THEN RESTITUICAOAGENCIAALTARENDA END AS RESTITUICAOAGENCIAALTARENDA,
    CASE WHEN isfinite(BOLSAFAMILIA) THEN BOLSAFAMILIA END AS BOLSAFAMILIA,
    CASE WHEN isfinite(ANOSULTIMARESTITUICAO) THEN ANOSULTIMARESTITUICAO END AS ANOSULTIMARESTITUICAO,
    CASE WHEN isfinite(ANOSULTIMADECLARACAO) THEN ANOSULTIMADECLARACAO END AS ANOSULTIMADECLARACAO,
    CASE WHEN isfinite(ANOSULTIMADECLARACAOPAGAR) THEN ANOSULTIMADECLARACAOPAGAR END AS ANOSULTIMADECLARACAOPAGAR,
    LOAD_TS_INCOME
  FROM (
    SELECT
      HS_CPF,
      TRY_CAST(NULLIF(regexp_extract(ESTIMATIVARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS ESTIMATIVARENDA,
      TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOISENTA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDDECLARACAOISENTA,
      TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAO10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDDECLARACAO10,
      TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOREST10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDDECLARACAOREST10,
      TRY_CAST(NULLIF(regexp_extract(QTDDECLARACAOPAGAR10, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS QTDDECLARACAOPAGAR10,
      TRY_CAST(NULLIF(regexp_extract(RESTITUICAOAGENCIAALTARENDA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS RESTITUICAOAGENCIAALTARENDA,
      TRY_CAST(NULLIF(regexp_extract(BOLSAFAMILIA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS BOLSAFAMILIA,
      TRY_CAST(NULLIF(regexp_extract(ANOSULTIMARESTITUICAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS ANOSULTIMARESTITUICAO,
      TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS ANOSULTIMADECLARACAO,
      TRY_CAST(NULLIF(regexp_extract(ANOSULTIMADECLARACAOPAGAR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS ANOSULTIMADECLARACAOPAGAR,
      LOAD_TS_INCOME
    FROM applicant_income
  )
),
e AS (
  SELECT
    HS_CPF,
    CASE WHEN isfinite(INDICEEMPREGO) THEN INDICEEMPREGO END AS INDICEEMPREGO,
    CASE WHEN isfinite(PORTEEMPREGADOR) THEN PORTEEMPREGADOR END AS PORTEEMPREGADOR,
    CASE WHEN isfinite(SOCIOEMPRESA) THEN SOCIOEMPRESA END AS SOCIOEMPRESA,
    CASE WHEN isfinite(FUNCIONARIOPUBLICO) THEN FUNCIONARIOPUBLICO END AS FUNCIONARIOPUBLICO,
    CASE WHEN isfinite(SEGMENTACAO) THEN SEGMENTACAO END AS SEGMENTACAO,
    CASE WHEN isfinite(SEGMENTACAOCOBRANCA) THEN SEGMENTACAOCOBRANCA END AS SEGMENTACAOCOBRANCA,
    CASE WHEN isfinite(SEGMENTACAOECOM) THEN SEGMENTACAOECOM END AS SEGMENTACAOECOM,
    CASE WHEN isfinite(SEGMENTACAOFIN) THEN SEGMENTACAOFIN END AS SEGMENTACAOFIN,
    CASE WHEN isfinite(SEGMENTACAOTELECOM) THEN SEGMENTACAOTELECOM END AS SEGMENTACAOTELECOM,
    LOAD_TS_EMPLOYMENT
  FROM (
    SELECT
      HS_CPF,
      TRY_CAST(NULLIF(regexp_extract(INDICEEMPREGO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS INDICEEMPREGO,
      TRY_CAST(NULLIF(regexp_extract(PORTEEMPREGADOR, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS PORTEEMPREGADOR,
      TRY_CAST(NULLIF(regexp_extract(SOCIOEMPRESA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS SOCIOEMPRESA,
      TRY_CAST(NULLIF(regexp_extract(FUNCIONARIOPUBLICO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS FUNCIONARIOPUBLICO,
      TRY_CAST(NULLIF(regexp_extract(SEGMENTACAO, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS SEGMENTACAO,
      TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOCOBRANCA, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS SEGMENTACAOCOBRANCA,
      TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS SEGMENTACAOECOM,
      TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOFIN, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS SEGMENTACAOFIN,
      TRY_CAST(NULLIF(regexp_extract(SEGMENTACAOTELECOM, '^[\s\x{0B}\x{85}\p{Z}]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[\s\x{0B}\x{85}\p{Z}]*$', 1), '') AS DOUBLE) AS SEGMENTACAOTELECOM,
      LOAD_TS_EMPLOYMENT
    FROM applicant_employment
  )
),
h AS (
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
),
r AS (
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
),
raw AS (
  SELECT HS_CPF, TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO, ORIENTACAO_SEXUAL, LOAD_TS_BASIC, LOAD_TS_INCOME, LOAD_TS_EMPLOYMENT, LOAD_TS_HOUSEHOLD, LOAD_TS_REGIONAL
  FROM b JOIN i USING (HS_CPF) JOIN e USING (HS_CPF) JOIN h USING (HS_CPF) JOIN r USING (HS_CPF)
),
clean AS (
  SELECT * FROM raw
  WHERE QTDEMAIL > 0
  AND ESTIMATIVARENDA > 0
  AND QTDDECLARACAO10 > 0
  AND QTDDECLARACAOREST10 > 0
  AND QTDDECLARACAOPAGAR10 > 0
  AND ANOSULTIMARESTITUICAO > 0
  AND ANOSULTIMADECLARACAO > 0
  AND ANOSULTIMADECLARACAOPAGAR > 0
  AND DISTZONARISCO > 0
  AND BOLSAFAMILIA IN (0, 1)
  AND FUNCIONARIOPUBLICOCASA IN (0, 1)
  AND IDHMUNICIPIO > 0
  AND IDHMUNICIPIO < 100
)
