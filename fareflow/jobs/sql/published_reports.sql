-- The report rows that fit the published tables.
-- uses: job_reports
SELECT * REPLACE (jumlah_pelanggan::INTEGER AS jumlah_pelanggan)
FROM job_reports
WHERE length(group_key) <= 50 AND coalesce(length(route_name), 0) <= 255
  AND jumlah_pelanggan <= 2147483647
  AND (report <> 'by_tarif' OR try_cast(group_key AS INTEGER) IS NOT NULL)
