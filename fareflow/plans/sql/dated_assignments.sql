-- Assignments with a readable date and a standard vehicle id.
-- uses: parse_assignment_date, vehicle_ids
SELECT tanggal, vehicle_id, rute_realisasi
FROM parse_assignment_date
LEFT JOIN vehicle_ids ON spelling = bus_body_no
WHERE tanggal IS NOT NULL
