{applicant_rows}, bands AS (SELECT CAST(lo AS INTEGER) AS band_lo, CAST(lo + 10 AS INTEGER) AS band_hi FROM range(0, 100, 10) t(lo)),
counted AS (
  SELECT band_lo, band_hi,
    (SELECT count(*) FROM clean WHERE IDHMUNICIPIO >= band_lo AND IDHMUNICIPIO < band_hi) AS rows,
    (SELECT count(*) FROM clean WHERE IDHMUNICIPIO >= band_lo AND IDHMUNICIPIO < band_hi AND BOLSAFAMILIA = 1) AS welfare
  FROM bands
)
SELECT band_lo, band_hi, rows, welfare, CASE WHEN rows > 0 THEN CAST(welfare AS DOUBLE) * 100 / rows END AS pct
FROM counted
