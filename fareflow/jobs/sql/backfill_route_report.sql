-- uses: report_by_route
SELECT id AS old_id, tanggal, route_code, route_name, gate_in_boo, jumlah_pelanggan, total_amount
FROM route_report_log
WHERE tanggal IS NULL OR tanggal NOT BETWEEN '2026-02-25' AND '2026-03-31'
UNION ALL
SELECT NULL, * FROM report_by_route WHERE tanggal BETWEEN '2026-02-25' AND '2026-03-31'
