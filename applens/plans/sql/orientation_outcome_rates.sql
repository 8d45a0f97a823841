{applicant_rows}
SELECT ORIENTACAO_SEXUAL, rows, paid, unpaid,
  CASE WHEN paid + unpaid > 0 THEN CAST(unpaid AS DOUBLE) * 100 / (paid + unpaid) END AS unpaid_pct
FROM (
  SELECT ORIENTACAO_SEXUAL, count(*) AS rows,
    count(*) FILTER (WHERE TARGET = 0) AS paid, count(*) FILTER (WHERE TARGET = 1) AS unpaid
  FROM clean GROUP BY ORIENTACAO_SEXUAL
)
