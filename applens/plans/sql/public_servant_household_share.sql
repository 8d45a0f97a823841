{applicant_rows}
SELECT n, total, CASE WHEN total > 0 THEN CAST(n AS DOUBLE) * 100 / total END AS pct
FROM (SELECT count(*) FILTER (WHERE FUNCIONARIOPUBLICOCASA = 1) AS n, count(FUNCIONARIOPUBLICOCASA) AS total FROM clean)
