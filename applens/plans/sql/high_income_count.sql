{applicant_rows}
SELECT count(*) FILTER (WHERE ESTIMATIVARENDA > 10000) AS n FROM clean
