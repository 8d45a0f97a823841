{applicant_rows}, lab AS (SELECT * FROM clean WHERE TARGET IN (0, 1)),
long AS (SELECT t, column_name, v FROM (SELECT * FROM (SELECT TARGET AS t, TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO FROM lab) UNPIVOT INCLUDE NULLS (v FOR column_name IN (TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO))))
SELECT g.column_name, coalesce(c.n, 0) AS n, c.r
FROM (VALUES ('TEMPOCPF'), ('DISTCENTROCIDADE'), ('DISTZONARISCO'), ('QTDENDERECO'), ('QTDEMAIL'), ('QTDCELULAR'), ('CELULARPROCON'), ('QTDFONEFIXO'), ('TELFIXOPROCON'), ('ESTIMATIVARENDA'), ('QTDDECLARACAOISENTA'), ('QTDDECLARACAO10'), ('QTDDECLARACAOREST10'), ('QTDDECLARACAOPAGAR10'), ('RESTITUICAOAGENCIAALTARENDA'), ('BOLSAFAMILIA'), ('ANOSULTIMARESTITUICAO'), ('ANOSULTIMADECLARACAO'), ('ANOSULTIMADECLARACAOPAGAR'), ('INDICEEMPREGO'), ('PORTEEMPREGADOR'), ('SOCIOEMPRESA'), ('FUNCIONARIOPUBLICO'), ('SEGMENTACAO'), ('SEGMENTACAOCOBRANCA'), ('SEGMENTACAOECOM'), ('SEGMENTACAOFIN'), ('SEGMENTACAOTELECOM'), ('QTDPESSOASCASA'), ('MENORRENDACASA'), ('MAIORRENDACASA'), ('MEDIARENDACASA'), ('MAIORIDADECASA'), ('MENORIDADECASA'), ('MEDIAIDADECASA'), ('INDICMENORDEIDADE'), ('COBRANCABAIXOCASA'), ('COBRANCAMEDIOCASA'), ('COBRANCAALTACASA'), ('SEGMENTACAOFINBAIXACASA'), ('SEGMENTACAOFINMEDIACASA'), ('SEGMENTACAOALTACASA'), ('BOLSAFAMILIACASA'), ('FUNCIONARIOPUBLICOCASA'), ('IDADEMEDIACEP'), ('PERCENTMASCCEP'), ('PERCENTFEMCEP'), ('PERCENTANALFABETOCEP'), ('PERCENTPRIMARIOCEP'), ('PERCENTFUNDAMENTALCEP'), ('PERCENTMEDIOCEP'), ('PERCENTSUPERIORCEP'), ('PERCENTMESTRADOCEP'), ('PERCENTDOUTORADOCEP'), ('PERCENTBOLSAFAMILIACEP'), ('PERCENTFUNCIONARIOPUBLICOCEP'), ('MEDIARENDACEP'), ('PIBMUNICIPIO'), ('QTDUTILITARIOMUNICIPIO'), ('QTDAUTOMOVELMUNICIPIO'), ('QTDCAMINHAOMUNICIPIO'), ('QTDCAMINHONETEMUNICIPIO'), ('QTDMOTOMUNICIPIO'), ('PERCENTPOPZONAURBANA'), ('IDHMUNICIPIO')) g(column_name) LEFT JOIN (
  SELECT column_name, count(v) AS n,
    CASE WHEN count(v) >= 2 AND var_samp(CASE WHEN v IS NOT NULL THEN t END) > 0 AND var_samp(v) > 0 THEN corr(v, t) END AS r
  FROM long GROUP BY column_name
) c USING (column_name)
