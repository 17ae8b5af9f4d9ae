-- uses: accepted_taps, dated_assignments
SELECT t.tanggal, route_code, route_name, is_entry AS gate_in_boo,
       count(card_number_var) AS jumlah_pelanggan, sum(fare)::BIGINT AS total_amount
FROM accepted_taps t
JOIN dated_assignments a ON a.tanggal = t.tanggal AND a.vehicle_id IS NOT DISTINCT FROM t.vehicle_id
JOIN routes ON route_code = rute_realisasi
WHERE feed = 'bus' AND route_name IS NOT NULL
GROUP BY ALL
