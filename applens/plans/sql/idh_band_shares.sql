{applicant_rows}, bands AS (SELECT CAST(lo AS INTEGER) AS band_lo, CAST(lo + 10 AS INTEGER) AS band_hi FROM range(0, 100, 10) t(lo)),
tot AS (SELECT count(IDHMUNICIPIO) AS total FROM clean)
SELECT band_lo, band_hi,
  (SELECT count(*) FROM clean WHERE IDHMUNICIPIO >= band_lo AND IDHMUNICIPIO < band_hi) AS n,
  total,
  CASE WHEN total > 0 THEN CAST((SELECT count(*) FROM clean WHERE IDHMUNICIPIO >= band_lo AND IDHMUNICIPIO < band_hi) AS DOUBLE) * 100 / total END AS pct
FROM bands, tot
