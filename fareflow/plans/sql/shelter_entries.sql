-- Accepted entries with a time and a shelter name.
-- uses: accepted_taps
SELECT line_no, shelter_name_var AS shelter_name, tanggal, waktu_transaksi
FROM accepted_taps
WHERE is_entry AND tanggal IS NOT NULL AND shelter_name_var IS NOT NULL
