{applicant_rows}
SELECT count(*) FILTER (WHERE DISTZONARISCO < 5 AND ESTIMATIVARENDA > 7000) AS n FROM clean
