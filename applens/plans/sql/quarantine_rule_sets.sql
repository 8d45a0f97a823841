{applicant_rows}
SELECT broken_rules, CAST(len(broken_rules) AS INTEGER) AS rules_broken, count(*) AS rows
FROM (SELECT list_filter([CASE WHEN NOT coalesce(QTDEMAIL > 0, false) THEN 'QTDEMAIL > 0' END, CASE WHEN NOT coalesce(ESTIMATIVARENDA > 0, false) THEN 'ESTIMATIVARENDA > 0' END, CASE WHEN NOT coalesce(QTDDECLARACAO10 > 0, false) THEN 'QTDDECLARACAO10 > 0' END, CASE WHEN NOT coalesce(QTDDECLARACAOREST10 > 0, false) THEN 'QTDDECLARACAOREST10 > 0' END, CASE WHEN NOT coalesce(QTDDECLARACAOPAGAR10 > 0, false) THEN 'QTDDECLARACAOPAGAR10 > 0' END, CASE WHEN NOT coalesce(ANOSULTIMARESTITUICAO > 0, false) THEN 'ANOSULTIMARESTITUICAO > 0' END, CASE WHEN NOT coalesce(ANOSULTIMADECLARACAO > 0, false) THEN 'ANOSULTIMADECLARACAO > 0' END, CASE WHEN NOT coalesce(ANOSULTIMADECLARACAOPAGAR > 0, false) THEN 'ANOSULTIMADECLARACAOPAGAR > 0' END, CASE WHEN NOT coalesce(DISTZONARISCO > 0, false) THEN 'DISTZONARISCO > 0' END, CASE WHEN NOT coalesce(BOLSAFAMILIA IN (0, 1), false) THEN 'BOLSAFAMILIA in (0,1)' END, CASE WHEN NOT coalesce(FUNCIONARIOPUBLICOCASA IN (0, 1), false) THEN 'FUNCIONARIOPUBLICOCASA in (0,1)' END, CASE WHEN NOT coalesce(IDHMUNICIPIO > 0, false) THEN 'IDHMUNICIPIO > 0' END, CASE WHEN NOT coalesce(IDHMUNICIPIO < 100, false) THEN 'IDHMUNICIPIO < 100' END], lambda x: x IS NOT NULL) AS broken_rules FROM raw)
WHERE len(broken_rules) > 0
GROUP BY broken_rules
