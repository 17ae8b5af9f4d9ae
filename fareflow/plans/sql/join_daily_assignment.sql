-- uses: accepted_taps, dated_assignments
SELECT line_no, t.tanggal, t.vehicle_id, rute_realisasi
FROM accepted_taps t
LEFT JOIN dated_assignments a
  ON a.tanggal = t.tanggal AND a.vehicle_id IS NOT DISTINCT FROM t.vehicle_id
WHERE feed = 'bus'
