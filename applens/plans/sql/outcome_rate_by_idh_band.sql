{applicant_rows}, bands AS (SELECT CAST(lo AS DOUBLE) AS band_lo, CAST(lo + 10 AS DOUBLE) AS band_hi FROM range(0, 100, 10) t(lo)),
counted AS (
  SELECT band_lo, band_hi,
    (SELECT count(*) FROM clean WHERE IDHMUNICIPIO >= band_lo AND (band_hi IS NULL OR IDHMUNICIPIO < band_hi)) AS rows,
    (SELECT count(*) FROM clean WHERE IDHMUNICIPIO >= band_lo AND (band_hi IS NULL OR IDHMUNICIPIO < band_hi) AND TARGET = 0) AS paid,
    (SELECT count(*) FROM clean WHERE IDHMUNICIPIO >= band_lo AND (band_hi IS NULL OR IDHMUNICIPIO < band_hi) AND TARGET = 1) AS unpaid
  FROM bands
)
SELECT band_lo, band_hi, rows, paid, unpaid,
  CASE WHEN paid + unpaid > 0 THEN CAST(unpaid AS DOUBLE) * 100 / (paid + unpaid) END AS unpaid_pct
FROM counted
