{applicant_rows}
SELECT SOCIOEMPRESA, TARGET, count(TARGET) AS n
FROM clean
WHERE ESTIMATIVARENDA > 5000
GROUP BY SOCIOEMPRESA, TARGET
