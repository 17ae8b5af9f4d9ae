SELECT id, lag(id) OVER runs AS previous_id, created_at,
       tanggal, route_code, route_name, gate_in_boo,
       jumlah_pelanggan::BIGINT - lag(jumlah_pelanggan) OVER runs AS count_change,
       total_amount - lag(total_amount) OVER runs AS amount_change
FROM route_report_log
WINDOW runs AS (PARTITION BY tanggal, route_code, route_name, gate_in_boo ORDER BY id)
QUALIFY previous_id IS NOT NULL
    AND (jumlah_pelanggan IS DISTINCT FROM lag(jumlah_pelanggan) OVER runs
         OR total_amount IS DISTINCT FROM lag(total_amount) OVER runs)
