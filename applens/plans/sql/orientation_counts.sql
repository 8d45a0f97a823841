{applicant_rows}
SELECT ORIENTACAO_SEXUAL, count(ORIENTACAO_SEXUAL) AS n FROM clean GROUP BY ORIENTACAO_SEXUAL
