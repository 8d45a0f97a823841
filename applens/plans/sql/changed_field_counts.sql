WITH
v_b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HS_CPF, LOAD_TS_BASIC ORDER BY TEMPOCPF ASC NULLS FIRST, DISTCENTROCIDADE ASC NULLS FIRST, DISTZONARISCO ASC NULLS FIRST, QTDENDERECO ASC NULLS FIRST, QTDEMAIL ASC NULLS FIRST, QTDCELULAR ASC NULLS FIRST, CELULARPROCON ASC NULLS FIRST, QTDFONEFIXO ASC NULLS FIRST, TELFIXOPROCON ASC NULLS FIRST, TARGET ASC NULLS FIRST, ORIENTACAO_SEXUAL ASC NULLS FIRST) AS rn FROM applicant_basic
  ) WHERE rn = 1
),
x_b AS (
  SELECT *, lag(TEMPOCPF) OVER w AS p_TEMPOCPF, lag(DISTCENTROCIDADE) OVER w AS p_DISTCENTROCIDADE, lag(DISTZONARISCO) OVER w AS p_DISTZONARISCO, lag(QTDENDERECO) OVER w AS p_QTDENDERECO, lag(QTDEMAIL) OVER w AS p_QTDEMAIL, lag(QTDCELULAR) OVER w AS p_QTDCELULAR, lag(CELULARPROCON) OVER w AS p_CELULARPROCON, lag(QTDFONEFIXO) OVER w AS p_QTDFONEFIXO, lag(TELFIXOPROCON) OVER w AS p_TELFIXOPROCON, lag(TARGET) OVER w AS p_TARGET, lag(ORIENTACAO_SEXUAL) OVER w AS p_ORIENTACAO_SEXUAL, row_number() OVER w > 1 AS has_prev FROM v_b
  WINDOW w AS (PARTITION BY HS_CPF ORDER BY LOAD_TS_BASIC)
),
v_i AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HS_CPF, LOAD_TS_INCOME ORDER BY ESTIMATIVARENDA ASC NULLS FIRST, QTDDECLARACAOISENTA ASC NULLS FIRST, QTDDECLARACAO10 ASC NULLS FIRST, QTDDECLARACAOREST10 ASC NULLS FIRST, QTDDECLARACAOPAGAR10 ASC NULLS FIRST, RESTITUICAOAGENCIAALTARENDA ASC NULLS FIRST, BOLSAFAMILIA ASC NULLS FIRST, ANOSULTIMARESTITUICAO ASC NULLS FIRST, ANOSULTIMADECLARACAO ASC NULLS FIRST, ANOSULTIMADECLARACAOPAGAR ASC NULLS FIRST) AS rn FROM applicant_income
  ) WHERE rn = 1
),
x_i AS (
  SELECT *, lag(ESTIMATIVARENDA) OVER w AS p_ESTIMATIVARENDA, lag(QTDDECLARACAOISENTA) OVER w AS p_QTDDECLARACAOISENTA, lag(QTDDECLARACAO10) OVER w AS p_QTDDECLARACAO10, lag(QTDDECLARACAOREST10) OVER w AS p_QTDDECLARACAOREST10, lag(QTDDECLARACAOPAGAR10) OVER w AS p_QTDDECLARACAOPAGAR10, lag(RESTITUICAOAGENCIAALTARENDA) OVER w AS p_RESTITUICAOAGENCIAALTARENDA, lag(BOLSAFAMILIA) OVER w AS p_BOLSAFAMILIA, lag(ANOSULTIMARESTITUICAO) OVER w AS p_ANOSULTIMARESTITUICAO, lag(ANOSULTIMADECLARACAO) OVER w AS p_ANOSULTIMADECLARACAO, lag(ANOSULTIMADECLARACAOPAGAR) OVER w AS p_ANOSULTIMADECLARACAOPAGAR, row_number() OVER w > 1 AS has_prev FROM v_i
  WINDOW w AS (PARTITION BY HS_CPF ORDER BY LOAD_TS_INCOME)
),
v_e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HS_CPF, LOAD_TS_EMPLOYMENT ORDER BY INDICEEMPREGO ASC NULLS FIRST, PORTEEMPREGADOR ASC NULLS FIRST, SOCIOEMPRESA ASC NULLS FIRST, FUNCIONARIOPUBLICO ASC NULLS FIRST, SEGMENTACAO ASC NULLS FIRST, SEGMENTACAOCOBRANCA ASC NULLS FIRST, SEGMENTACAOECOM ASC NULLS FIRST, SEGMENTACAOFIN ASC NULLS FIRST, SEGMENTACAOTELECOM ASC NULLS FIRST) AS rn FROM applicant_employment
  ) WHERE rn = 1
),
x_e AS (
  SELECT *, lag(INDICEEMPREGO) OVER w AS p_INDICEEMPREGO, lag(PORTEEMPREGADOR) OVER w AS p_PORTEEMPREGADOR, lag(SOCIOEMPRESA) OVER w AS p_SOCIOEMPRESA, lag(FUNCIONARIOPUBLICO) OVER w AS p_FUNCIONARIOPUBLICO, lag(SEGMENTACAO) OVER w AS p_SEGMENTACAO, lag(SEGMENTACAOCOBRANCA) OVER w AS p_SEGMENTACAOCOBRANCA, lag(SEGMENTACAOECOM) OVER w AS p_SEGMENTACAOECOM, lag(SEGMENTACAOFIN) OVER w AS p_SEGMENTACAOFIN, lag(SEGMENTACAOTELECOM) OVER w AS p_SEGMENTACAOTELECOM, row_number() OVER w > 1 AS has_prev FROM v_e
  WINDOW w AS (PARTITION BY HS_CPF ORDER BY LOAD_TS_EMPLOYMENT)
),
v_h AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HS_CPF, LOAD_TS_HOUSEHOLD ORDER BY QTDPESSOASCASA ASC NULLS FIRST, MENORRENDACASA ASC NULLS FIRST, MAIORRENDACASA ASC NULLS FIRST, MEDIARENDACASA ASC NULLS FIRST, MAIORIDADECASA ASC NULLS FIRST, MENORIDADECASA ASC NULLS FIRST, MEDIAIDADECASA ASC NULLS FIRST, INDICMENORDEIDADE ASC NULLS FIRST, COBRANCABAIXOCASA ASC NULLS FIRST, COBRANCAMEDIOCASA ASC NULLS FIRST, COBRANCAALTACASA ASC NULLS FIRST, SEGMENTACAOFINBAIXACASA ASC NULLS FIRST, SEGMENTACAOFINMEDIACASA ASC NULLS FIRST, SEGMENTACAOALTACASA ASC NULLS FIRST, BOLSAFAMILIACASA ASC NULLS FIRST, FUNCIONARIOPUBLICOCASA ASC NULLS FIRST) AS rn FROM applicant_household
  ) WHERE rn = 1
),
x_h AS (
  SELECT *, lag(QTDPESSOASCASA) OVER w AS p_QTDPESSOASCASA, lag(MENORRENDACASA) OVER w AS p_MENORRENDACASA, lag(MAIORRENDACASA) OVER w AS p_MAIORRENDACASA, lag(MEDIARENDACASA) OVER w AS p_MEDIARENDACASA, lag(MAIORIDADECASA) OVER w AS p_MAIORIDADECASA, lag(MENORIDADECASA) OVER w AS p_MENORIDADECASA, lag(MEDIAIDADECASA) OVER w AS p_MEDIAIDADECASA, lag(INDICMENORDEIDADE) OVER w AS p_INDICMENORDEIDADE, lag(COBRANCABAIXOCASA) OVER w AS p_COBRANCABAIXOCASA, lag(COBRANCAMEDIOCASA) OVER w AS p_COBRANCAMEDIOCASA, lag(COBRANCAALTACASA) OVER w AS p_COBRANCAALTACASA, lag(SEGMENTACAOFINBAIXACASA) OVER w AS p_SEGMENTACAOFINBAIXACASA, lag(SEGMENTACAOFINMEDIACASA) OVER w AS p_SEGMENTACAOFINMEDIACASA, lag(SEGMENTACAOALTACASA) OVER w AS p_SEGMENTACAOALTACASA, lag(BOLSAFAMILIACASA) OVER w AS p_BOLSAFAMILIACASA, lag(FUNCIONARIOPUBLICOCASA) OVER w AS p_FUNCIONARIOPUBLICOCASA, row_number() OVER w > 1 AS has_prev FROM v_h
  WINDOW w AS (PARTITION BY HS_CPF ORDER BY LOAD_TS_HOUSEHOLD)
),
v_r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY HS_CPF, LOAD_TS_REGIONAL ORDER BY IDADEMEDIACEP ASC NULLS FIRST, PERCENTMASCCEP ASC NULLS FIRST, PERCENTFEMCEP ASC NULLS FIRST, PERCENTANALFABETOCEP ASC NULLS FIRST, PERCENTPRIMARIOCEP ASC NULLS FIRST, PERCENTFUNDAMENTALCEP ASC NULLS FIRST, PERCENTMEDIOCEP ASC NULLS FIRST, PERCENTSUPERIORCEP ASC NULLS FIRST, PERCENTMESTRADOCEP ASC NULLS FIRST, PERCENTDOUTORADOCEP ASC NULLS FIRST, PERCENTBOLSAFAMILIACEP ASC NULLS FIRST, PERCENTFUNCIONARIOPUBLICOCEP ASC NULLS FIRST, MEDIARENDACEP ASC NULLS FIRST, PIBMUNICIPIO ASC NULLS FIRST, QTDUTILITARIOMUNICIPIO ASC NULLS FIRST, QTDAUTOMOVELMUNICIPIO ASC NULLS FIRST, QTDCAMINHAOMUNICIPIO ASC NULLS FIRST, QTDCAMINHONETEMUNICIPIO ASC NULLS FIRST, QTDMOTOMUNICIPIO ASC NULLS FIRST, PERCENTPOPZONAURBANA ASC NULLS FIRST, IDHMUNICIPIO ASC NULLS FIRST) AS rn FROM applicant_regional
  ) WHERE rn = 1
),
x_r AS (
  SELECT *, lag(IDADEMEDIACEP) OVER w AS p_IDADEMEDIACEP, lag(PERCENTMASCCEP) OVER w AS p_PERCENTMASCCEP, lag(PERCENTFEMCEP) OVER w AS p_PERCENTFEMCEP, lag(PERCENTANALFABETOCEP) OVER w AS p_PERCENTANALFABETOCEP, lag(PERCENTPRIMARIOCEP) OVER w AS p_PERCENTPRIMARIOCEP, lag(PERCENTFUNDAMENTALCEP) OVER w AS p_PERCENTFUNDAMENTALCEP, lag(PERCENTMEDIOCEP) OVER w AS p_PERCENTMEDIOCEP, lag(PERCENTSUPERIORCEP) OVER w AS p_PERCENTSUPERIORCEP, lag(PERCENTMESTRADOCEP) OVER w AS p_PERCENTMESTRADOCEP, lag(PERCENTDOUTORADOCEP) OVER w AS p_PERCENTDOUTORADOCEP, lag(PERCENTBOLSAFAMILIACEP) OVER w AS p_PERCENTBOLSAFAMILIACEP, lag(PERCENTFUNCIONARIOPUBLICOCEP) OVER w AS p_PERCENTFUNCIONARIOPUBLICOCEP, lag(MEDIARENDACEP) OVER w AS p_MEDIARENDACEP, lag(PIBMUNICIPIO) OVER w AS p_PIBMUNICIPIO, lag(QTDUTILITARIOMUNICIPIO) OVER w AS p_QTDUTILITARIOMUNICIPIO, lag(QTDAUTOMOVELMUNICIPIO) OVER w AS p_QTDAUTOMOVELMUNICIPIO, lag(QTDCAMINHAOMUNICIPIO) OVER w AS p_QTDCAMINHAOMUNICIPIO, lag(QTDCAMINHONETEMUNICIPIO) OVER w AS p_QTDCAMINHONETEMUNICIPIO, lag(QTDMOTOMUNICIPIO) OVER w AS p_QTDMOTOMUNICIPIO, lag(PERCENTPOPZONAURBANA) OVER w AS p_PERCENTPOPZONAURBANA, lag(IDHMUNICIPIO) OVER w AS p_IDHMUNICIPIO, row_number() OVER w > 1 AS has_prev FROM v_r
  WINDOW w AS (PARTITION BY HS_CPF ORDER BY LOAD_TS_REGIONAL)
)
SELECT 'applicant_basic' AS table_name, 'TEMPOCPF' AS column_name, count(*) FILTER (WHERE has_prev AND TEMPOCPF IS DISTINCT FROM p_TEMPOCPF) AS changes FROM x_b
UNION ALL
SELECT 'applicant_basic' AS table_name, 'DISTCENTROCIDADE' AS column_name, count(*) FILTER (WHERE has_prev AND DISTCENTROCIDADE IS DISTINCT FROM p_DISTCENTROCIDADE) AS changes FROM x_b
UNION ALL
SELECT 'applicant_basic' AS table_name, 'DISTZONARISCO' AS column_name, count(*) FILTER (WHERE has_prev AND DISTZONARISCO IS DISTINCT FROM p_DISTZONARISCO) AS changes FROM x_b
UNION ALL
SELECT 'applicant_basic' AS table_name, 'QTDENDERECO' AS column_name, count(*) FILTER (WHERE has_prev AND QTDENDERECO IS DISTINCT FROM p_QTDENDERECO) AS changes FROM x_b
UNION ALL
SELECT 'applicant_basic' AS table_name, 'QTDEMAIL' AS column_name, count(*) FILTER (WHERE has_prev AND QTDEMAIL IS DISTINCT FROM p_QTDEMAIL) AS changes FROM x_b
UNION ALL
SELECT 'applicant_basic' AS table_name, 'QTDCELULAR' AS column_name, count(*) FILTER (WHERE has_prev AND QTDCELULAR IS DISTINCT FROM p_QTDCELULAR) AS changes FROM x_b
UNION ALL
SELECT 'applicant_basic' AS table_name, 'CELULARPROCON' AS column_name, count(*) FILTER (WHERE has_prev AND CELULARPROCON IS DISTINCT FROM p_CELULARPROCON) AS changes FROM x_b
UNION ALL
SELECT 'applicant_basic' AS table_name, 'QTDFONEFIXO' AS column_name, count(*) FILTER (WHERE has_prev AND QTDFONEFIXO IS DISTINCT FROM p_QTDFONEFIXO) AS changes FROM x_b
UNION ALL
SELECT 'applicant_basic' AS table_name, 'TELFIXOPROCON' AS column_name, count(*) FILTER (WHERE has_prev AND TELFIXOPROCON IS DISTINCT FROM p_TELFIXOPROCON) AS changes FROM x_b
UNION ALL
SELECT 'applicant_basic' AS table_name, 'TARGET' AS column_name, count(*) FILTER (WHERE has_prev AND TARGET IS DISTINCT FROM p_TARGET) AS changes FROM x_b
UNION ALL
SELECT 'applicant_basic' AS table_name, 'ORIENTACAO_SEXUAL' AS column_name, count(*) FILTER (WHERE has_prev AND ORIENTACAO_SEXUAL IS DISTINCT FROM p_ORIENTACAO_SEXUAL) AS changes FROM x_b
UNION ALL
SELECT 'applicant_income' AS table_name, 'ESTIMATIVARENDA' AS column_name, count(*) FILTER (WHERE has_prev AND ESTIMATIVARENDA IS DISTINCT FROM p_ESTIMATIVARENDA) AS changes FROM x_i
UNION ALL
SELECT 'applicant_income' AS table_name, 'QTDDECLARACAOISENTA' AS column_name, count(*) FILTER (WHERE has_prev AND QTDDECLARACAOISENTA IS DISTINCT FROM p_QTDDECLARACAOISENTA) AS changes FROM x_i
UNION ALL
SELECT 'applicant_income' AS table_name, 'QTDDECLARACAO10' AS column_name, count(*) FILTER (WHERE has_prev AND QTDDECLARACAO10 IS DISTINCT FROM p_QTDDECLARACAO10) AS changes FROM x_i
UNION ALL
SELECT 'applicant_income' AS table_name, 'QTDDECLARACAOREST10' AS column_name, count(*) FILTER (WHERE has_prev AND QTDDECLARACAOREST10 IS DISTINCT FROM p_QTDDECLARACAOREST10) AS changes FROM x_i
UNION ALL
SELECT 'applicant_income' AS table_name, 'QTDDECLARACAOPAGAR10' AS column_name, count(*) FILTER (WHERE has_prev AND QTDDECLARACAOPAGAR10 IS DISTINCT FROM p_QTDDECLARACAOPAGAR10) AS changes FROM x_i
UNION ALL
SELECT 'applicant_income' AS table_name, 'RESTITUICAOAGENCIAALTARENDA' AS column_name, count(*) FILTER (WHERE has_prev AND RESTITUICAOAGENCIAALTARENDA IS DISTINCT FROM p_RESTITUICAOAGENCIAALTARENDA) AS changes FROM x_i
UNION ALL
SELECT 'applicant_income' AS table_name, 'BOLSAFAMILIA' AS column_name, count(*) FILTER (WHERE has_prev AND BOLSAFAMILIA IS DISTINCT FROM p_BOLSAFAMILIA) AS changes FROM x_i
UNION ALL
SELECT 'applicant_income' AS table_name, 'ANOSULTIMARESTITUICAO' AS column_name, count(*) FILTER (WHERE has_prev AND ANOSULTIMARESTITUICAO IS DISTINCT FROM p_ANOSULTIMARESTITUICAO) AS changes FROM x_i
UNION ALL
SELECT 'applicant_income' AS table_name, 'ANOSULTIMADECLARACAO' AS column_name, count(*) FILTER (WHERE has_prev AND ANOSULTIMADECLARACAO IS DISTINCT FROM p_ANOSULTIMADECLARACAO) AS changes FROM x_i
UNION ALL
SELECT 'applicant_income' AS table_name, 'ANOSULTIMADECLARACAOPAGAR' AS column_name, count(*) FILTER (WHERE has_prev AND ANOSULTIMADECLARACAOPAGAR IS DISTINCT FROM p_ANOSULTIMADECLARACAOPAGAR) AS changes FROM x_i
UNION ALL
SELECT 'applicant_employment' AS table_name, 'INDICEEMPREGO' AS column_name, count(*) FILTER (WHERE has_prev AND INDICEEMPREGO IS DISTINCT FROM p_INDICEEMPREGO) AS changes FROM x_e
UNION ALL
SELECT 'applicant_employment' AS table_name, 'PORTEEMPREGADOR' AS column_name, count(*) FILTER (WHERE has_prev AND PORTEEMPREGADOR IS DISTINCT FROM p_PORTEEMPREGADOR) AS changes FROM x_e
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SOCIOEMPRESA' AS column_name, count(*) FILTER (WHERE has_prev AND SOCIOEMPRESA IS DISTINCT FROM p_SOCIOEMPRESA) AS changes FROM x_e
UNION ALL
SELECT 'applicant_employment' AS table_name, 'FUNCIONARIOPUBLICO' AS column_name, count(*) FILTER (WHERE has_prev AND FUNCIONARIOPUBLICO IS DISTINCT FROM p_FUNCIONARIOPUBLICO) AS changes FROM x_e
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SEGMENTACAO' AS column_name, count(*) FILTER (WHERE has_prev AND SEGMENTACAO IS DISTINCT FROM p_SEGMENTACAO) AS changes FROM x_e
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SEGMENTACAOCOBRANCA' AS column_name, count(*) FILTER (WHERE has_prev AND SEGMENTACAOCOBRANCA IS DISTINCT FROM p_SEGMENTACAOCOBRANCA) AS changes FROM x_e
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SEGMENTACAOECOM' AS column_name, count(*) FILTER (WHERE has_prev AND SEGMENTACAOECOM IS DISTINCT FROM p_SEGMENTACAOECOM) AS changes FROM x_e
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SEGMENTACAOFIN' AS column_name, count(*) FILTER (WHERE has_prev AND SEGMENTACAOFIN IS DISTINCT FROM p_SEGMENTACAOFIN) AS changes FROM x_e
UNION ALL
SELECT 'applicant_employment' AS table_name, 'SEGMENTACAOTELECOM' AS column_name, count(*) FILTER (WHERE has_prev AND SEGMENTACAOTELECOM IS DISTINCT FROM p_SEGMENTACAOTELECOM) AS changes FROM x_e
UNION ALL
SELECT 'applicant_household' AS table_name, 'QTDPESSOASCASA' AS column_name, count(*) FILTER (WHERE has_prev AND QTDPESSOASCASA IS DISTINCT FROM p_QTDPESSOASCASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'MENORRENDACASA' AS column_name, count(*) FILTER (WHERE has_prev AND MENORRENDACASA IS DISTINCT FROM p_MENORRENDACASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'MAIORRENDACASA' AS column_name, count(*) FILTER (WHERE has_prev AND MAIORRENDACASA IS DISTINCT FROM p_MAIORRENDACASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'MEDIARENDACASA' AS column_name, count(*) FILTER (WHERE has_prev AND MEDIARENDACASA IS DISTINCT FROM p_MEDIARENDACASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'MAIORIDADECASA' AS column_name, count(*) FILTER (WHERE has_prev AND MAIORIDADECASA IS DISTINCT FROM p_MAIORIDADECASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'MENORIDADECASA' AS column_name, count(*) FILTER (WHERE has_prev AND MENORIDADECASA IS DISTINCT FROM p_MENORIDADECASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'MEDIAIDADECASA' AS column_name, count(*) FILTER (WHERE has_prev AND MEDIAIDADECASA IS DISTINCT FROM p_MEDIAIDADECASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'INDICMENORDEIDADE' AS column_name, count(*) FILTER (WHERE has_prev AND INDICMENORDEIDADE IS DISTINCT FROM p_INDICMENORDEIDADE) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'COBRANCABAIXOCASA' AS column_name, count(*) FILTER (WHERE has_prev AND COBRANCABAIXOCASA IS DISTINCT FROM p_COBRANCABAIXOCASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'COBRANCAMEDIOCASA' AS column_name, count(*) FILTER (WHERE has_prev AND COBRANCAMEDIOCASA IS DISTINCT FROM p_COBRANCAMEDIOCASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'COBRANCAALTACASA' AS column_name, count(*) FILTER (WHERE has_prev AND COBRANCAALTACASA IS DISTINCT FROM p_COBRANCAALTACASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'SEGMENTACAOFINBAIXACASA' AS column_name, count(*) FILTER (WHERE has_prev AND SEGMENTACAOFINBAIXACASA IS DISTINCT FROM p_SEGMENTACAOFINBAIXACASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'SEGMENTACAOFINMEDIACASA' AS column_name, count(*) FILTER (WHERE has_prev AND SEGMENTACAOFINMEDIACASA IS DISTINCT FROM p_SEGMENTACAOFINMEDIACASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'SEGMENTACAOALTACASA' AS column_name, count(*) FILTER (WHERE has_prev AND SEGMENTACAOALTACASA IS DISTINCT FROM p_SEGMENTACAOALTACASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'BOLSAFAMILIACASA' AS column_name, count(*) FILTER (WHERE has_prev AND BOLSAFAMILIACASA IS DISTINCT FROM p_BOLSAFAMILIACASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_household' AS table_name, 'FUNCIONARIOPUBLICOCASA' AS column_name, count(*) FILTER (WHERE has_prev AND FUNCIONARIOPUBLICOCASA IS DISTINCT FROM p_FUNCIONARIOPUBLICOCASA) AS changes FROM x_h
UNION ALL
SELECT 'applicant_regional' AS table_name, 'IDADEMEDIACEP' AS column_name, count(*) FILTER (WHERE has_prev AND IDADEMEDIACEP IS DISTINCT FROM p_IDADEMEDIACEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTMASCCEP' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTMASCCEP IS DISTINCT FROM p_PERCENTMASCCEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTFEMCEP' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTFEMCEP IS DISTINCT FROM p_PERCENTFEMCEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTANALFABETOCEP' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTANALFABETOCEP IS DISTINCT FROM p_PERCENTANALFABETOCEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTPRIMARIOCEP' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTPRIMARIOCEP IS DISTINCT FROM p_PERCENTPRIMARIOCEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTFUNDAMENTALCEP' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTFUNDAMENTALCEP IS DISTINCT FROM p_PERCENTFUNDAMENTALCEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTMEDIOCEP' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTMEDIOCEP IS DISTINCT FROM p_PERCENTMEDIOCEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTSUPERIORCEP' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTSUPERIORCEP IS DISTINCT FROM p_PERCENTSUPERIORCEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTMESTRADOCEP' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTMESTRADOCEP IS DISTINCT FROM p_PERCENTMESTRADOCEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTDOUTORADOCEP' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTDOUTORADOCEP IS DISTINCT FROM p_PERCENTDOUTORADOCEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTBOLSAFAMILIACEP' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTBOLSAFAMILIACEP IS DISTINCT FROM p_PERCENTBOLSAFAMILIACEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTFUNCIONARIOPUBLICOCEP' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTFUNCIONARIOPUBLICOCEP IS DISTINCT FROM p_PERCENTFUNCIONARIOPUBLICOCEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'MEDIARENDACEP' AS column_name, count(*) FILTER (WHERE has_prev AND MEDIARENDACEP IS DISTINCT FROM p_MEDIARENDACEP) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PIBMUNICIPIO' AS column_name, count(*) FILTER (WHERE has_prev AND PIBMUNICIPIO IS DISTINCT FROM p_PIBMUNICIPIO) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'QTDUTILITARIOMUNICIPIO' AS column_name, count(*) FILTER (WHERE has_prev AND QTDUTILITARIOMUNICIPIO IS DISTINCT FROM p_QTDUTILITARIOMUNICIPIO) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'QTDAUTOMOVELMUNICIPIO' AS column_name, count(*) FILTER (WHERE has_prev AND QTDAUTOMOVELMUNICIPIO IS DISTINCT FROM p_QTDAUTOMOVELMUNICIPIO) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'QTDCAMINHAOMUNICIPIO' AS column_name, count(*) FILTER (WHERE has_prev AND QTDCAMINHAOMUNICIPIO IS DISTINCT FROM p_QTDCAMINHAOMUNICIPIO) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'QTDCAMINHONETEMUNICIPIO' AS column_name, count(*) FILTER (WHERE has_prev AND QTDCAMINHONETEMUNICIPIO IS DISTINCT FROM p_QTDCAMINHONETEMUNICIPIO) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'QTDMOTOMUNICIPIO' AS column_name, count(*) FILTER (WHERE has_prev AND QTDMOTOMUNICIPIO IS DISTINCT FROM p_QTDMOTOMUNICIPIO) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'PERCENTPOPZONAURBANA' AS column_name, count(*) FILTER (WHERE has_prev AND PERCENTPOPZONAURBANA IS DISTINCT FROM p_PERCENTPOPZONAURBANA) AS changes FROM x_r
UNION ALL
SELECT 'applicant_regional' AS table_name, 'IDHMUNICIPIO' AS column_name, count(*) FILTER (WHERE has_prev AND IDHMUNICIPIO IS DISTINCT FROM p_IDHMUNICIPIO) AS changes FROM x_r
