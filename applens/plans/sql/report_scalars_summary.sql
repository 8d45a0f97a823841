{applicant_rows}
SELECT min(QTDEMAIL) AS min_emails, max(QTDEMAIL) AS max_emails,
  count(*) FILTER (WHERE ESTIMATIVARENDA > 10000) AS high_income_n,
  count(*) FILTER (WHERE BOLSAFAMILIA = 1) AS welfare_n,
  CASE WHEN count(FUNCIONARIOPUBLICOCASA) > 0
    THEN CAST(count(*) FILTER (WHERE FUNCIONARIOPUBLICOCASA = 1) AS DOUBLE) * 100 / count(FUNCIONARIOPUBLICOCASA) END AS public_servant_pct,
  count(*) FILTER (WHERE DISTZONARISCO < 5 AND ESTIMATIVARENDA > 7000) AS near_risk_high_income_n,
  count(*) AS clean_rows
FROM clean
