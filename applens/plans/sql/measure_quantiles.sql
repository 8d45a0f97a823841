{applicant_rows}, vals AS (
  SELECT column_name, v,
    row_number() OVER (PARTITION BY column_name ORDER BY v) AS rn,
    count(v) OVER (PARTITION BY column_name) AS n
  FROM (SELECT * FROM (SELECT TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO FROM clean) UNPIVOT (v FOR column_name IN (TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO)))
),
names AS (SELECT g.column_name, coalesce(c.n, 0) AS n FROM (VALUES ('TEMPOCPF'), ('DISTCENTROCIDADE'), ('DISTZONARISCO'), ('QTDENDERECO'), ('QTDEMAIL'), ('QTDCELULAR'), ('CELULARPROCON'), ('QTDFONEFIXO'), ('TELFIXOPROCON'), ('TARGET'), ('ESTIMATIVARENDA'), ('QTDDECLARACAOISENTA'), ('QTDDECLARACAO10'), ('QTDDECLARACAOREST10'), ('QTDDECLARACAOPAGAR10'), ('RESTITUICAOAGENCIAALTARENDA'), ('BOLSAFAMILIA'), ('ANOSULTIMARESTITUICAO'), ('ANOSULTIMADECLARACAO'), ('ANOSULTIMADECLARACAOPAGAR'), ('INDICEEMPREGO'), ('PORTEEMPREGADOR'), ('SOCIOEMPRESA'), ('FUNCIONARIOPUBLICO'), ('SEGMENTACAO'), ('SEGMENTACAOCOBRANCA'), ('SEGMENTACAOECOM'), ('SEGMENTACAOFIN'), ('SEGMENTACAOTELECOM'), ('QTDPESSOASCASA'), ('MENORRENDACASA'), ('MAIORRENDACASA'), ('MEDIARENDACASA'), ('MAIORIDADECASA'), ('MENORIDADECASA'), ('MEDIAIDADECASA'), ('INDICMENORDEIDADE'), ('COBRANCABAIXOCASA'), ('COBRANCAMEDIOCASA'), ('COBRANCAALTACASA'), ('SEGMENTACAOFINBAIXACASA'), ('SEGMENTACAOFINMEDIACASA'), ('SEGMENTACAOALTACASA'), ('BOLSAFAMILIACASA'), ('FUNCIONARIOPUBLICOCASA'), ('IDADEMEDIACEP'), ('PERCENTMASCCEP'), ('PERCENTFEMCEP'), ('PERCENTANALFABETOCEP'), ('PERCENTPRIMARIOCEP'), ('PERCENTFUNDAMENTALCEP'), ('PERCENTMEDIOCEP'), ('PERCENTSUPERIORCEP'), ('PERCENTMESTRADOCEP'), ('PERCENTDOUTORADOCEP'), ('PERCENTBOLSAFAMILIACEP'), ('PERCENTFUNCIONARIOPUBLICOCEP'), ('MEDIARENDACEP'), ('PIBMUNICIPIO'), ('QTDUTILITARIOMUNICIPIO'), ('QTDAUTOMOVELMUNICIPIO'), ('QTDCAMINHAOMUNICIPIO'), ('QTDCAMINHONETEMUNICIPIO'), ('QTDMOTOMUNICIPIO'), ('PERCENTPOPZONAURBANA'), ('IDHMUNICIPIO')) g(column_name) LEFT JOIN (SELECT column_name, count(v) AS n FROM (SELECT * FROM (SELECT TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO FROM clean) UNPIVOT INCLUDE NULLS (v FOR column_name IN (TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO))) GROUP BY column_name) c USING (column_name))
SELECT names.column_name, names.n,
  (SELECT min(v) FROM vals WHERE vals.column_name = names.column_name AND rn >= ceil(0.25 * vals.n)) AS p25,
  (SELECT min(v) FROM vals WHERE vals.column_name = names.column_name AND rn >= ceil(0.5 * vals.n)) AS p50,
  (SELECT min(v) FROM vals WHERE vals.column_name = names.column_name AND rn >= ceil(0.75 * vals.n)) AS p75
FROM names
