{applicant_rows}
SELECT SOCIOEMPRESA,
  count(*) FILTER (WHERE TARGET = 0) AS paid,
  count(*) FILTER (WHERE TARGET = 1) AS unpaid,
  count(*) FILTER (WHERE TARGET IS NULL OR TARGET NOT IN (0, 1)) AS other
FROM clean
WHERE ESTIMATIVARENDA > 5000
GROUP BY SOCIOEMPRESA
