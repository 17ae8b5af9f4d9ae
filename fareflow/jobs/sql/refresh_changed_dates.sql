-- A full rebuild over the merged taps.
-- replaces: transaksi_bus = merged_bus_taps, transaksi_halte = merged_shelter_taps
-- uses: job_reports
SELECT *, EXISTS (
    SELECT 1 FROM merged_taps
    WHERE origin = 'delivery' AND status_var = 'S' AND CAST(waktu_transaksi AS DATE) = tanggal
) AS rewritten
FROM job_reports
