-- uses: dated_assignments, vehicle_takings
SELECT a.*, coalesce(taps, 0) AS taps,
       coalesce(total_amount, 0) * (assignments - 1) AS surplus_amount
FROM (
    SELECT tanggal, vehicle_id, count(*) AS assignments,
           count(DISTINCT rute_realisasi) AS distinct_routes
    FROM dated_assignments
    GROUP BY ALL
) a
LEFT JOIN vehicle_takings t
  ON t.tanggal = a.tanggal AND t.vehicle_id IS NOT DISTINCT FROM a.vehicle_id
WHERE assignments > 1
