-- uses: dated_assignments, vehicle_takings
SELECT t.*, a.tanggal AS source_date, a.rute_realisasi AS route_code
FROM (SELECT * FROM vehicle_takings ANTI JOIN dated_assignments USING (tanggal, vehicle_id)) t
LEFT JOIN dated_assignments a
  ON a.vehicle_id = t.vehicle_id AND a.rute_realisasi IS NOT NULL
 AND t.tanggal - a.tanggal BETWEEN 1 AND 7
WHERE t.vehicle_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY t.tanggal, t.vehicle_id ORDER BY a.tanggal DESC, a.rute_realisasi) = 1
