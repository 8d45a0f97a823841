{applicant_rows}, long AS (SELECT * FROM (SELECT * FROM (SELECT TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO FROM clean) UNPIVOT INCLUDE NULLS (v FOR column_name IN (TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO)))),
stats AS (SELECT g.column_name, coalesce(c.n, 0) AS n, c.mean, c.sd FROM (VALUES ('TEMPOCPF'), ('DISTCENTROCIDADE'), ('DISTZONARISCO'), ('QTDENDERECO'), ('QTDEMAIL'), ('QTDCELULAR'), ('CELULARPROCON'), ('QTDFONEFIXO'), ('TELFIXOPROCON'), ('TARGET'), ('ESTIMATIVARENDA'), ('QTDDECLARACAOISENTA'), ('QTDDECLARACAO10'), ('QTDDECLARACAOREST10'), ('QTDDECLARACAOPAGAR10'), ('RESTITUICAOAGENCIAALTARENDA'), ('BOLSAFAMILIA'), ('ANOSULTIMARESTITUICAO'), ('ANOSULTIMADECLARACAO'), ('ANOSULTIMADECLARACAOPAGAR'), ('INDICEEMPREGO'), ('PORTEEMPREGADOR'), ('SOCIOEMPRESA'), ('FUNCIONARIOPUBLICO'), ('SEGMENTACAO'), ('SEGMENTACAOCOBRANCA'), ('SEGMENTACAOECOM'), ('SEGMENTACAOFIN'), ('SEGMENTACAOTELECOM'), ('QTDPESSOASCASA'), ('MENORRENDACASA'), ('MAIORRENDACASA'), ('MEDIARENDACASA'), ('MAIORIDADECASA'), ('MENORIDADECASA'), ('MEDIAIDADECASA'), ('INDICMENORDEIDADE'), ('COBRANCABAIXOCASA'), ('COBRANCAMEDIOCASA'), ('COBRANCAALTACASA'), ('SEGMENTACAOFINBAIXACASA'), ('SEGMENTACAOFINMEDIACASA'), ('SEGMENTACAOALTACASA'), ('BOLSAFAMILIACASA'), ('FUNCIONARIOPUBLICOCASA'), ('IDADEMEDIACEP'), ('PERCENTMASCCEP'), ('PERCENTFEMCEP'), ('PERCENTANALFABETOCEP'), ('PERCENTPRIMARIOCEP'), ('PERCENTFUNDAMENTALCEP'), ('PERCENTMEDIOCEP'), ('PERCENTSUPERIORCEP'), ('PERCENTMESTRADOCEP'), ('PERCENTDOUTORADOCEP'), ('PERCENTBOLSAFAMILIACEP'), ('PERCENTFUNCIONARIOPUBLICOCEP'), ('MEDIARENDACEP'), ('PIBMUNICIPIO'), ('QTDUTILITARIOMUNICIPIO'), ('QTDAUTOMOVELMUNICIPIO'), ('QTDCAMINHAOMUNICIPIO'), ('QTDCAMINHONETEMUNICIPIO'), ('QTDMOTOMUNICIPIO'), ('PERCENTPOPZONAURBANA'), ('IDHMUNICIPIO')) g(column_name) LEFT JOIN (SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM long GROUP BY column_name) c USING (column_name))
SELECT s.column_name, s.n, s.mean, CASE WHEN s.n >= 2 THEN s.sd END AS stddev,
  CASE WHEN s.n >= 2 THEN (SELECT count(*) FROM long l WHERE l.column_name = s.column_name AND abs(l.v - s.mean) > 3 * s.sd) ELSE 0 END AS outliers
FROM stats s
