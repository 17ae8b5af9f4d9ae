-- uses: join_daily_assignment
SELECT * FROM join_daily_assignment LEFT JOIN routes ON route_code = rute_realisasi
