{applicant_rows}
SELECT 'IDHMUNICIPIO' AS column_name, count(IDHMUNICIPIO) AS n FROM raw
UNION ALL
SELECT 'FUNCIONARIOPUBLICOCASA', count(FUNCIONARIOPUBLICOCASA) FROM raw
