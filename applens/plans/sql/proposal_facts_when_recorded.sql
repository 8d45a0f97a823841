{applicant_rows},
proposals AS (SELECT row_number() OVER () AS id, * FROM b),
known_i AS (
  SELECT p.id, arg_min(s.rowid, s.place) AS row
  FROM proposals p JOIN (
    SELECT rowid, HS_CPF, LOAD_TS_INCOME, row_number() OVER (ORDER BY LOAD_TS_INCOME DESC, ESTIMATIVARENDA NULLS FIRST, QTDDECLARACAOISENTA NULLS FIRST, QTDDECLARACAO10 NULLS FIRST, QTDDECLARACAOREST10 NULLS FIRST, QTDDECLARACAOPAGAR10 NULLS FIRST, RESTITUICAOAGENCIAALTARENDA NULLS FIRST, BOLSAFAMILIA NULLS FIRST, ANOSULTIMARESTITUICAO NULLS FIRST, ANOSULTIMADECLARACAO NULLS FIRST, ANOSULTIMADECLARACAOPAGAR NULLS FIRST) AS place
    FROM (SELECT row_number() OVER () AS rowid, * FROM applicant_income)
  ) s ON s.HS_CPF = p.HS_CPF AND s.LOAD_TS_INCOME <= p.LOAD_TS_BASIC
  GROUP BY p.id
),
typed_i AS (SELECT row_number() OVER () AS row, * EXCLUDE (HS_CPF) FROM i),
known_e AS (
  SELECT p.id, arg_min(s.rowid, s.place) AS row
  FROM proposals p JOIN (
    SELECT rowid, HS_CPF, LOAD_TS_EMPLOYMENT, row_number() OVER (ORDER BY LOAD_TS_EMPLOYMENT DESC, INDICEEMPREGO NULLS FIRST, PORTEEMPREGADOR NULLS FIRST, SOCIOEMPRESA NULLS FIRST, FUNCIONARIOPUBLICO NULLS FIRST, SEGMENTACAO NULLS FIRST, SEGMENTACAOCOBRANCA NULLS FIRST, SEGMENTACAOECOM NULLS FIRST, SEGMENTACAOFIN NULLS FIRST, SEGMENTACAOTELECOM NULLS FIRST) AS place
    FROM (SELECT row_number() OVER () AS rowid, * FROM applicant_employment)
  ) s ON s.HS_CPF = p.HS_CPF AND s.LOAD_TS_EMPLOYMENT <= p.LOAD_TS_BASIC
  GROUP BY p.id
),
typed_e AS (SELECT row_number() OVER () AS row, * EXCLUDE (HS_CPF) FROM e),
known_h AS (
  SELECT p.id, arg_min(s.rowid, s.place) AS row
  FROM proposals p JOIN (
    SELECT rowid, HS_CPF, LOAD_TS_HOUSEHOLD, row_number() OVER (ORDER BY LOAD_TS_HOUSEHOLD DESC, QTDPESSOASCASA NULLS FIRST, MENORRENDACASA NULLS FIRST, MAIORRENDACASA NULLS FIRST, MEDIARENDACASA NULLS FIRST, MAIORIDADECASA NULLS FIRST, MENORIDADECASA NULLS FIRST, MEDIAIDADECASA NULLS FIRST, INDICMENORDEIDADE NULLS FIRST, COBRANCABAIXOCASA NULLS FIRST, COBRANCAMEDIOCASA NULLS FIRST, COBRANCAALTACASA NULLS FIRST, SEGMENTACAOFINBAIXACASA NULLS FIRST, SEGMENTACAOFINMEDIACASA NULLS FIRST, SEGMENTACAOALTACASA NULLS FIRST, BOLSAFAMILIACASA NULLS FIRST, FUNCIONARIOPUBLICOCASA NULLS FIRST) AS place
    FROM (SELECT row_number() OVER () AS rowid, * FROM applicant_household)
  ) s ON s.HS_CPF = p.HS_CPF AND s.LOAD_TS_HOUSEHOLD <= p.LOAD_TS_BASIC
  GROUP BY p.id
),
typed_h AS (SELECT row_number() OVER () AS row, * EXCLUDE (HS_CPF) FROM h),
known_r AS (
  SELECT p.id, arg_min(s.rowid, s.place) AS row
  FROM proposals p JOIN (
    SELECT rowid, HS_CPF, LOAD_TS_REGIONAL, row_number() OVER (ORDER BY LOAD_TS_REGIONAL DESC, IDADEMEDIACEP NULLS FIRST, PERCENTMASCCEP NULLS FIRST, PERCENTFEMCEP NULLS FIRST, PERCENTANALFABETOCEP NULLS FIRST, PERCENTPRIMARIOCEP NULLS FIRST, PERCENTFUNDAMENTALCEP NULLS FIRST, PERCENTMEDIOCEP NULLS FIRST, PERCENTSUPERIORCEP NULLS FIRST, PERCENTMESTRADOCEP NULLS FIRST, PERCENTDOUTORADOCEP NULLS FIRST, PERCENTBOLSAFAMILIACEP NULLS FIRST, PERCENTFUNCIONARIOPUBLICOCEP NULLS FIRST, MEDIARENDACEP NULLS FIRST, PIBMUNICIPIO NULLS FIRST, QTDUTILITARIOMUNICIPIO NULLS FIRST, QTDAUTOMOVELMUNICIPIO NULLS FIRST, QTDCAMINHAOMUNICIPIO NULLS FIRST, QTDCAMINHONETEMUNICIPIO NULLS FIRST, QTDMOTOMUNICIPIO NULLS FIRST, PERCENTPOPZONAURBANA NULLS FIRST, IDHMUNICIPIO NULLS FIRST) AS place
    FROM (SELECT row_number() OVER () AS rowid, * FROM applicant_regional)
  ) s ON s.HS_CPF = p.HS_CPF AND s.LOAD_TS_REGIONAL <= p.LOAD_TS_BASIC
  GROUP BY p.id
),
typed_r AS (SELECT row_number() OVER () AS row, * EXCLUDE (HS_CPF) FROM r)
SELECT HS_CPF, [TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO] AS measures, ORIENTACAO_SEXUAL, LOAD_TS_BASIC, LOAD_TS_INCOME, LOAD_TS_EMPLOYMENT, LOAD_TS_HOUSEHOLD, LOAD_TS_REGIONAL
FROM proposals
LEFT JOIN known_i USING (id) LEFT JOIN typed_i ON typed_i.row = known_i.row
LEFT JOIN known_e USING (id) LEFT JOIN typed_e ON typed_e.row = known_e.row
LEFT JOIN known_h USING (id) LEFT JOIN typed_h ON typed_h.row = known_h.row
LEFT JOIN known_r USING (id) LEFT JOIN typed_r ON typed_r.row = known_r.row
