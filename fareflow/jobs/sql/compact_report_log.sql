SELECT tanggal, route_code, route_name, gate_in_boo, jumlah_pelanggan, total_amount,
       id, created_at, count(*) OVER same_key AS versions
FROM route_report_log
WINDOW same_key AS (PARTITION BY tanggal, route_code, route_name, gate_in_boo)
QUALIFY id = max(id) OVER same_key
