-- uses: dated_assignments
WITH worked AS (
    SELECT DISTINCT vehicle_id, rute_realisasi AS route_code, tanggal
    FROM dated_assignments
    WHERE vehicle_id IS NOT NULL AND rute_realisasi IS NOT NULL
), marked AS (
    SELECT *, lag(tanggal) OVER history IS DISTINCT FROM tanggal - 1 AS opens,
              lead(tanggal) OVER history IS DISTINCT FROM tanggal + 1 AS closes
    FROM worked
    WINDOW history AS (PARTITION BY vehicle_id, route_code ORDER BY tanggal)
)
SELECT vehicle_id, route_code, a.tanggal AS valid_from, min(b.tanggal) AS valid_to,
       CAST(min(b.tanggal) - a.tanggal + 1 AS INTEGER) AS days
FROM marked a
JOIN marked b USING (vehicle_id, route_code)
WHERE a.opens AND b.closes AND b.tanggal >= a.tanggal
GROUP BY vehicle_id, route_code, a.tanggal
