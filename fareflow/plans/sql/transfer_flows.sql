-- uses: rider_taps, dated_assignments
SELECT rute_realisasi AS route_code,
       coalesce(a.shelter_name_var, b.shelter_name_var) AS shelter_name,
       if(b.feed = 'bus', 'to_bus', 'to_shelter') AS direction,
       count(*) AS transfers,
       avg(epoch_us(b.waktu_transaksi) - epoch_us(a.waktu_transaksi)) / 1e6 AS mean_wait_seconds
FROM rider_taps a
JOIN rider_taps b ON b.card_number_var = a.card_number_var AND b.card_step = a.card_step + 1
JOIN (SELECT DISTINCT * FROM dated_assignments) r
  ON r.vehicle_id = coalesce(a.vehicle_id, b.vehicle_id)
 AND r.tanggal = if(a.feed = 'bus', a.tanggal, b.tanggal)
WHERE NOT a.is_entry AND b.is_entry AND a.feed <> b.feed
  AND b.waktu_transaksi <= a.waktu_transaksi + INTERVAL 45 MINUTE
  AND rute_realisasi IS NOT NULL AND shelter_name IS NOT NULL
GROUP BY ALL
