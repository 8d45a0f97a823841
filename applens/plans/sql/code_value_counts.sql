{applicant_rows}
SELECT column_name, v AS value, count(*) AS n FROM (SELECT * FROM (SELECT CELULARPROCON, TELFIXOPROCON, TARGET, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, INDICMENORDEIDADE, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA FROM raw) UNPIVOT INCLUDE NULLS (v FOR column_name IN (CELULARPROCON, TELFIXOPROCON, TARGET, RESTITUICAOAGENCIAALTARENDA, BOLSAFAMILIA, INDICEEMPREGO, PORTEEMPREGADOR, SOCIOEMPRESA, FUNCIONARIOPUBLICO, SEGMENTACAO, SEGMENTACAOCOBRANCA, SEGMENTACAOECOM, SEGMENTACAOFIN, SEGMENTACAOTELECOM, INDICMENORDEIDADE, BOLSAFAMILIACASA, FUNCIONARIOPUBLICOCASA))) GROUP BY column_name, v
