{applicant_rows}
SELECT count(*) FILTER (WHERE BOLSAFAMILIA = 1) AS n FROM clean
