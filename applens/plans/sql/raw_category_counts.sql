SELECT 'TARGET' AS column_name, TARGET AS value, count(*) AS n FROM applicant_basic GROUP BY TARGET
UNION ALL
SELECT 'ORIENTACAO_SEXUAL', ORIENTACAO_SEXUAL, count(*) FROM applicant_basic GROUP BY ORIENTACAO_SEXUAL
