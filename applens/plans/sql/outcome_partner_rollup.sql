{applicant_rows}
SELECT CASE GROUPING(SOCIOEMPRESA, TARGET) WHEN 0 THEN 'pair' WHEN 1 THEN 'partner' ELSE 'all' END AS level,
  SOCIOEMPRESA, TARGET, count(TARGET) AS n
FROM clean
WHERE ESTIMATIVARENDA > 5000
GROUP BY ROLLUP (SOCIOEMPRESA, TARGET)
