-- uses: report_by_route
SELECT *, row_number() OVER (ORDER BY tanggal, route_code, route_name, gate_in_boo) AS position
FROM report_by_route
