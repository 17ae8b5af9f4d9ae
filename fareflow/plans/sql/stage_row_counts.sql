-- uses: first_copies, accepted_taps, report_by_card_type, report_by_route, report_by_fare
SELECT 'transaksi_bus' AS dataset, 'input' AS stage, count(*) AS row_count FROM transaksi_bus
UNION ALL SELECT 'transaksi_halte', 'input', count(*) FROM transaksi_halte
UNION ALL SELECT 'realisasi_bus', 'input', count(*) FROM realisasi_bus
UNION ALL SELECT 'routes', 'input', count(*) FROM routes
UNION ALL SELECT 'shelter_corridor', 'input', count(*) FROM shelter_corridor
UNION ALL SELECT 'transaksi_bus', 'deduplicated', count(*) FROM first_copies WHERE feed = 'bus'
UNION ALL SELECT 'transaksi_halte', 'deduplicated', count(*) FROM first_copies WHERE feed = 'halte'
UNION ALL SELECT 'transaksi_bus', 'successful', count(*) FROM accepted_taps WHERE feed = 'bus'
UNION ALL SELECT 'transaksi_halte', 'successful', count(*) FROM accepted_taps WHERE feed = 'halte'
UNION ALL SELECT 'by_card_type', 'report', count(*) FROM report_by_card_type
UNION ALL SELECT 'by_route', 'report', count(*) FROM report_by_route
UNION ALL SELECT 'by_tarif', 'report', count(*) FROM report_by_fare
