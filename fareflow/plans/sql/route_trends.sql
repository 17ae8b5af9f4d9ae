-- uses: report_by_route
SELECT *, boardings / nullif(week_before, 0) - 1 AS growth
FROM (
    SELECT a.tanggal, route_code, route_name, a.jumlah_pelanggan AS boardings,
           sum(b.jumlah_pelanggan) FILTER (b.tanggal > a.tanggal - 7) / 7 AS mean_7d,
           max(b.jumlah_pelanggan) FILTER (b.tanggal = a.tanggal - 7) AS week_before
    FROM report_by_route a
    JOIN report_by_route b USING (route_code, route_name, gate_in_boo)
    WHERE gate_in_boo AND b.tanggal <= a.tanggal
    GROUP BY ALL
)
