-- The vehicle-days whose route is inferred, with their one assigned route.
-- uses: accepted_taps, dated_assignments
SELECT tanggal, vehicle_id,
       CASE count(DISTINCT rute_realisasi) WHEN 1 THEN min(rute_realisasi) END AS assigned_route
FROM accepted_taps
LEFT JOIN dated_assignments USING (tanggal, vehicle_id)
WHERE is_located AND tanggal IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY ALL
