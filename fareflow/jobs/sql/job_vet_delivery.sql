-- uses: scan_table, typed_deliveries
WITH sides AS (
    SELECT false AS is_new, * FROM scan_table
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM typed_deliveries WHERE is_readable
), watched AS (
    SELECT feed, unnest([
        'card_type_var', 'fare_int', 'status_var', 'gate_in_boo', 'free_service_boo',
        'waktu_transaksi', if(feed = 'bus', 'armada_id_var', 'shelter_name_var')]) AS column_name
    FROM (VALUES ('bus'), ('halte')) feeds(feed)
), counted AS (
    SELECT feed, column_name,
           CASE column_name
               WHEN 'card_type_var' THEN card_type_var
               WHEN 'fare_int' THEN fare_int::VARCHAR
               WHEN 'status_var' THEN status_var
               WHEN 'gate_in_boo' THEN coalesce(gate_in_boo, true)::VARCHAR
               WHEN 'free_service_boo' THEN coalesce(free_service_boo, true)::VARCHAR
               WHEN 'waktu_transaksi' THEN hour(waktu_transaksi)::VARCHAR
               ELSE coalesce(armada_id_var, shelter_name_var)
           END AS value,
           count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM watched
    LEFT JOIN sides USING (feed)
    GROUP BY ALL
), totalled AS (
    SELECT *, sum(old_rows) OVER whole::BIGINT AS stored_rows,
           sum(new_rows) OVER whole::BIGINT AS delivered_rows
    FROM counted
    WINDOW whole AS (PARTITION BY feed, column_name)
)
SELECT feed, column_name, stored_rows, delivered_rows,
       sum(if(value IS NULL, old_rows, 0))::BIGINT AS stored_nulls,
       sum(if(value IS NULL, new_rows, 0))::BIGINT AS delivered_nulls,
       count(value) FILTER (old_rows = 0 AND new_rows > 0) AS new_values,
       sum(abs(old_rows * delivered_rows - new_rows * stored_rows))
           / nullif(2 * stored_rows * delivered_rows, 0) AS distance,
       coalesce(distance > 0.1, true) AS drifted
FROM totalled
GROUP BY feed, column_name, stored_rows, delivered_rows
