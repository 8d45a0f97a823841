{applicant_rows}, ks AS (SELECT CASE WHEN coalesce(QTDEMAIL > 0, false) THEN 0 ELSE 1 END + CASE WHEN coalesce(ESTIMATIVARENDA > 0, false) THEN 0 ELSE 1 END + CASE WHEN coalesce(QTDDECLARACAO10 > 0, false) THEN 0 ELSE 1 END + CASE WHEN coalesce(QTDDECLARACAOREST10 > 0, false) THEN 0 ELSE 1 END + CASE WHEN coalesce(QTDDECLARACAOPAGAR10 > 0, false) THEN 0 ELSE 1 END + CASE WHEN coalesce(ANOSULTIMARESTITUICAO > 0, false) THEN 0 ELSE 1 END + CASE WHEN coalesce(ANOSULTIMADECLARACAO > 0, false) THEN 0 ELSE 1 END + CASE WHEN coalesce(ANOSULTIMADECLARACAOPAGAR > 0, false) THEN 0 ELSE 1 END + CASE WHEN coalesce(DISTZONARISCO > 0, false) THEN 0 ELSE 1 END + CASE WHEN coalesce(BOLSAFAMILIA IN (0, 1), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(FUNCIONARIOPUBLICOCASA IN (0, 1), false) THEN 0 ELSE 1 END + CASE WHEN coalesce(IDHMUNICIPIO > 0, false) THEN 0 ELSE 1 END + CASE WHEN coalesce(IDHMUNICIPIO < 100, false) THEN 0 ELSE 1 END AS k FROM raw)
SELECT CAST(g.k AS INTEGER) AS rules_broken, count(ks.k) AS rows
FROM range(0, 14) g(k) LEFT JOIN ks ON ks.k = g.k
GROUP BY g.k
