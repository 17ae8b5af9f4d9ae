-- uses: report_by_card_type, report_by_route, report_by_fare
SELECT 'by_card_type' AS report, tanggal, card_type AS group_key, NULL::VARCHAR AS route_name,
       gate_in_boo, jumlah_pelanggan, total_amount
FROM report_by_card_type
UNION ALL
SELECT 'by_route', * FROM report_by_route
UNION ALL
SELECT 'by_tarif', tanggal, tarif::VARCHAR, NULL, gate_in_boo, jumlah_pelanggan, total_amount
FROM report_by_fare
