{applicant_rows}
SELECT names.column_name, coalesce(a.n, 0) AS n, coalesce(a.nulls, 0) AS nulls, a.mean, a.stddev, a.min_value, a.max_value
FROM (VALUES ('TEMPOCPF'), ('DISTCENTROCIDADE'), ('DISTZONARISCO'), ('QTDENDERECO'), ('QTDEMAIL'), ('QTDCELULAR'), ('CELULARPROCON'), ('QTDFONEFIXO'), ('TELFIXOPROCON'), ('TARGET'), ('ESTIMATIVARENDA'), ('QTDDECLARACAOISENTA'), ('QTDDECLARACAO10'), ('QTDDECLARACAOREST10'), ('QTDDECLARACAOPAGAR10'), ('RESTITUICAOAGENCIAALTARENDA'), ('BOLSAFAMILIA'), ('ANOSULTIMARESTITUICAO'), ('ANOSULTIMADECLARACAO'), ('ANOSULTIMADECLARACAOPAGAR'), ('INDICEEMPREGO'), ('PORTEEMPREGADOR'), ('SOCIOEMPRESA'), ('FUNCIONARIOPUBLICO'), ('SEGMENTACAO'), ('SEGMENTACAOCOBRANCA'), ('SEGMENTACAOECOM'), ('SEGMENTACAOFIN'), ('SEGMENTACAOTELECOM'), ('QTDPESSOASCASA'), ('MENORRENDACASA'), ('MAIORRENDACASA'), ('MEDIARENDACASA'), ('MAIORIDADECASA'), ('MENORIDADECASA'), ('MEDIAIDADECASA'), ('INDICMENORDEIDADE'), ('COBRANCABAIXOCASA'), ('COBRANCAMEDIOCASA'), ('COBRANCAALTACASA'), ('SEGMENTACAOFINBAIXACASA'), ('SEGMENTACAOFINMEDIACASA'), ('SEGMENTACAOALTACASA'), ('BOLSAFAMILIACASA'), ('FUNCIONARIOPUBLICOCASA'), ('IDADEMEDIACEP'), ('PERCENTMASCCEP'), ('PERCENTFEMCEP'), ('PERCENTANALFABETOCEP'), ('PERCENTPRIMARIOCEP'), ('PERCENTFUNDAMENTALCEP'), ('PERCENTMEDIOCEP'), ('PERCENTSUPERIORCEP'), ('PERCENTMESTRADOCEP'), ('PERCENTDOUTORADOCEP'), ('PERCENTBOLSAFAMILIACEP'), ('PERCENTFUNCIONARIOPUBLICOCEP'), ('MEDIARENDACEP'), ('PIBMUNICIPIO'), ('QTDUTILITARIOMUNICIPIO'), ('QTDAUTOMOVELMUNICIPIO'), ('QTDCAMINHAOMUNICIPIO'), ('QTDCAMINHONETEMUNICIPIO'), ('QTDMOTOMUNICIPIO'), ('PERCENTPOPZONAURBANA'), ('IDHMUNICIPIO')) AS names(column_name) LEFT JOIN (
  SELECT column_name, count(v) AS n, count(*) - count(v) AS nulls, avg(v) AS mean,
    CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min_value, max(v) AS max_value
  FROM (SELECT * FROM (SELECT TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO FROM raw) UNPIVOT INCLUDE NULLS (v FOR column_name IN (TEMPOCPF, DISTCENTROCIDADE, DISTZONARISCO, QTDENDERECO, QTDEMAIL, QTDCELULAR, CELULARPROCON, QTDFONEFIXO, TELFIXOPROCON, TARGET, ESTIMATIVARENDA, QTDDECLARACAOISENTA, QTDDECLARACAO10, QTDDECLARACAOREST10, QTDDECLARACAOPAGAR10, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, ANOSULTIMARESTITUICAO, ANOSULTIMADECLARACAO, ANOSULTIMADECLARACAOPAGAR, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, QTDPESSOASCASA, MENORRENDACASA, MAIORRENDACASA, MEDIARENDACASA, MAIORIDADECASA, MENORIDADECASA, MEDIAIDADECASA, INDICMENORDEIDADE, COBRANCABAIXOCASA, COBRANCAMEDIOCASA, COBRANCAALTACASA, SEGMENTACAOFINBAIXACASA, SEGMENTACAOFINMEDIACASA, SEGMENTACAOALTACASA, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA, IDADEMEDIACEP, PERCENTMASCCEP, PERCENTFEMCEP, PERCENTANALFABETOCEP, PERCENTPRIMARIOCEP, PERCENTFUNDAMENTALCEP, PERCENTMEDIOCEP, PERCENTSUPERIORCEP, PERCENTMESTRADOCEP, PERCENTDOUTORADOCEP, PERCENTBOLSAFAMILIACEP, PERCENTFUNCIONARIOPUBLICOCEP, MEDIARENDACEP, PIBMUNICIPIO, QTDUTILITARIOMUNICIPIO, QTDAUTOMOVELMUNICIPIO, QTDCAMINHAOMUNICIPIO, QTDCAMINHONETEMUNICIPIO, QTDMOTOMUNICIPIO, PERCENTPOPZONAURBANA, IDHMUNICIPIO))) GROUP BY column_name
) a USING (column_name)
