{applicant_rows}, long AS (SELECT t, column_name, v FROM (SELECT * FROM (SELECT TARGET AS t, TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO FROM clean) UNPIVOT INCLUDE NULLS (v FOR column_name IN (TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO))))
SELECT n.column_name, o.target, count(l.v) AS n, avg(l.v) AS mean
FROM (VALUES ('TEMPOCPF'), ('DISTCENTROCIDADE'), ('DISTZONARISCO'), ('QTDENDERECO'), ('QTDEMAIL'), ('QTDCELULAR'), ('CELULARPROCON'), ('QTDFONEFIXO'), ('TELFIXOPROCON'), ('TARGET'), ('ESTIMATIVARENDA'), ('QTDDECLARACAOISENTA'), ('QTDDECLARACAO10'), ('QTDDECLARACAOREST10'), ('QTDDECLARACAOPAGAR10'), ('RESTITUICAOAGENCIAALTARENDA'), ('BOLSAFAMILIA'), ('ANOSULTIMARESTITUICAO'), ('ANOSULTIMADECLARACAO'), ('ANOSULTIMADECLARACAOPAGAR'), ('INDICEEMPREGO'), ('PORTEEMPREGADOR'), ('SOCIOEMPRESA'), ('FUNCIONARIOPUBLICO'), ('SEGMENTACAO'), ('SEGMENTACAOCOBRANCA'), ('SEGMENTACAOECOM'), ('SEGMENTACAOFIN'), ('SEGMENTACAOTELECOM'), ('QTDPESSOASCASA'), ('MENORRENDACASA'), ('MAIORRENDACASA'), ('MEDIARENDACASA'), ('MAIORIDADECASA'), ('MENORIDADECASA'), ('MEDIAIDADECASA'), ('INDICMENORDEIDADE'), ('COBRANCABAIXOCASA'), ('COBRANCAMEDIOCASA'), ('COBRANCAALTACASA'), ('SEGMENTACAOFINBAIXACASA'), ('SEGMENTACAOFINMEDIACASA'), ('SEGMENTACAOALTACASA'), ('BOLSAFAMILIACASA'), ('FUNCIONARIOPUBLICOCASA'), ('IDADEMEDIACEP'), ('PERCENTMASCCEP'), ('PERCENTFEMCEP'), ('PERCENTANALFABETOCEP'), ('PERCENTPRIMARIOCEP'), ('PERCENTFUNDAMENTALCEP'), ('PERCENTMEDIOCEP'), ('PERCENTSUPERIORCEP'), ('PERCENTMESTRADOCEP'), ('PERCENTDOUTORADOCEP'), ('PERCENTBOLSAFAMILIACEP'), ('PERCENTFUNCIONARIOPUBLICOCEP'), ('MEDIARENDACEP'), ('PIBMUNICIPIO'), ('QTDUTILITARIOMUNICIPIO'), ('QTDAUTOMOVELMUNICIPIO'), ('QTDCAMINHAOMUNICIPIO'), ('QTDCAMINHONETEMUNICIPIO'), ('QTDMOTOMUNICIPIO'), ('PERCENTPOPZONAURBANA'), ('IDHMUNICIPIO')) n(column_name)
CROSS JOIN (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) o(target)
LEFT JOIN long l ON l.column_name = n.column_name AND l.t = o.target
GROUP BY n.column_name, o.target
