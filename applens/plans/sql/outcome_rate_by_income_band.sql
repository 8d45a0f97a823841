{applicant_rows}, bands AS (SELECT * FROM (VALUES (0.0::DOUBLE, 1000.0::DOUBLE), (1000.0, 2000.0), (2000.0, 5000.0), (5000.0, 7000.0), (7000.0, 10000.0), (10000.0, NULL)) t(band_lo, band_hi)),
counted AS (
  SELECT band_lo, band_hi,
    (SELECT count(*) FROM clean WHERE ESTIMATIVARENDA >= band_lo AND (band_hi IS NULL OR ESTIMATIVARENDA < band_hi)) AS rows,
    (SELECT count(*) FROM clean WHERE ESTIMATIVARENDA >= band_lo AND (band_hi IS NULL OR ESTIMATIVARENDA < band_hi) AND TARGET = 0) AS paid,
    (SELECT count(*) FROM clean WHERE ESTIMATIVARENDA >= band_lo AND (band_hi IS NULL OR ESTIMATIVARENDA < band_hi) AND TARGET = 1) AS unpaid
  FROM bands
)
SELECT band_lo, band_hi, rows, paid, unpaid,
  CASE WHEN paid + unpaid > 0 THEN CAST(unpaid AS DOUBLE) * 100 / (paid + unpaid) END AS unpaid_pct
FROM counted
