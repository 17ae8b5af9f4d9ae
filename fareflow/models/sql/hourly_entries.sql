-- What the forecast predicts: entries per shelter and clock hour.
-- uses: shelter_entries
SELECT shelter_name, date_trunc('hour', waktu_transaksi) AS hour_start, count(*) AS entries
FROM shelter_entries
GROUP BY ALL
