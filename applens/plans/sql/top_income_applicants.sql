{applicant_rows}
SELECT HS_CPF, ESTIMATIVARENDA, TARGET, SOCIOEMPRESA, rank
FROM (
  SELECT HS_CPF, ESTIMATIVARENDA, TARGET, SOCIOEMPRESA,
    CAST(rank() OVER (ORDER BY ESTIMATIVARENDA DESC) AS BIGINT) AS rank
  FROM clean WHERE ESTIMATIVARENDA IS NOT NULL
)
WHERE rank <= 100
