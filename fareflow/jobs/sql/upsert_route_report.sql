-- uses: report_by_route, compact_report_log
SELECT tanggal, route_code, route_name, gate_in_boo,
       first(jumlah_pelanggan ORDER BY is_fresh DESC) AS jumlah_pelanggan,
       first(total_amount ORDER BY is_fresh DESC) AS total_amount,
       CASE WHEN count(*) = 2 THEN 'updated'
            WHEN bool_or(is_fresh) THEN 'inserted'
            ELSE 'kept' END AS action
FROM (
    SELECT *, true AS is_fresh FROM report_by_route
    UNION ALL BY NAME
    SELECT *, false AS is_fresh FROM compact_report_log
)
GROUP BY tanggal, route_code, route_name, gate_in_boo
