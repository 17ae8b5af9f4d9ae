-- uses: accepted_taps, dated_assignments
SELECT line_no, t.tanggal, t.vehicle_id, rute_realisasi, route_name,
       CASE WHEN a.tanggal IS NULL THEN 'no_assignment'
            WHEN route_code IS NULL THEN 'unknown_route'
            WHEN route_name IS NULL THEN 'unnamed_route'
            ELSE 'routed' END AS outcome,
       fare
FROM accepted_taps t
LEFT JOIN dated_assignments a
  ON a.tanggal = t.tanggal AND a.vehicle_id IS NOT DISTINCT FROM t.vehicle_id
LEFT JOIN routes ON route_code = rute_realisasi
WHERE feed = 'bus' AND t.tanggal IS NOT NULL
