{applicant_rows}
SELECT 'QTDEMAIL > 0' AS rule, count(*) FILTER (WHERE NOT coalesce(QTDEMAIL > 0, false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'ESTIMATIVARENDA > 0' AS rule, count(*) FILTER (WHERE NOT coalesce(ESTIMATIVARENDA > 0, false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'QTDDECLARACAO10 > 0' AS rule, count(*) FILTER (WHERE NOT coalesce(QTDDECLARACAO10 > 0, false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'QTDDECLARACAOREST10 > 0' AS rule, count(*) FILTER (WHERE NOT coalesce(QTDDECLARACAOREST10 > 0, false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'QTDDECLARACAOPAGAR10 > 0' AS rule, count(*) FILTER (WHERE NOT coalesce(QTDDECLARACAOPAGAR10 > 0, false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'ANOSULTIMARESTITUICAO > 0' AS rule, count(*) FILTER (WHERE NOT coalesce(ANOSULTIMARESTITUICAO > 0, false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'ANOSULTIMADECLARACAO > 0' AS rule, count(*) FILTER (WHERE NOT coalesce(ANOSULTIMADECLARACAO > 0, false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'ANOSULTIMADECLARACAOPAGAR > 0' AS rule, count(*) FILTER (WHERE NOT coalesce(ANOSULTIMADECLARACAOPAGAR > 0, false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'DISTZONARISCO > 0' AS rule, count(*) FILTER (WHERE NOT coalesce(DISTZONARISCO > 0, false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'BOLSAFAMILIA in (0,1)' AS rule, count(*) FILTER (WHERE NOT coalesce(BOLSAFAMILIA IN (0, 1), false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'FUNCIONARIOPUBLICOCASA in (0,1)' AS rule, count(*) FILTER (WHERE NOT coalesce(FUNCIONARIOPUBLICOCASA IN (0, 1), false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'IDHMUNICIPIO > 0' AS rule, count(*) FILTER (WHERE NOT coalesce(IDHMUNICIPIO > 0, false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'IDHMUNICIPIO < 100' AS rule, count(*) FILTER (WHERE NOT coalesce(IDHMUNICIPIO < 100, false)) AS failed, count(*) AS total FROM raw
UNION ALL
SELECT 'any', count(*) FILTER (WHERE NOT coalesce(QTDEMAIL > 0 AND ESTIMATIVARENDA > 0 AND QTDDECLARACAO10 > 0 AND QTDDECLARACAOREST10 > 0 AND QTDDECLARACAOPAGAR10 > 0 AND ANOSULTIMARESTITUICAO > 0 AND ANOSULTIMADECLARACAO > 0 AND ANOSULTIMADECLARACAOPAGAR > 0 AND DISTZONARISCO > 0 AND BOLSAFAMILIA IN (0, 1) AND FUNCIONARIOPUBLICOCASA IN (0, 1) AND IDHMUNICIPIO > 0 AND IDHMUNICIPIO < 100, false)), count(*) FROM raw
