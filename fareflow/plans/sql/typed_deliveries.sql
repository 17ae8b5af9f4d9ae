-- Both deliveries with their types, and whether each row is readable.
-- uses: delivered_fields
SELECT feed, line_no,
       max(as_text) FILTER (column_name = 'uuid') AS uuid,
       max(as_time) FILTER (column_name = 'waktu_transaksi') AS waktu_transaksi,
       max(as_text) FILTER (column_name = 'armada_id_var') AS armada_id_var,
       max(as_text) FILTER (column_name = 'no_body_var') AS no_body_var,
       max(as_text) FILTER (column_name = 'shelter_name_var') AS shelter_name_var,
       max(as_text) FILTER (column_name = 'terminal_name_var') AS terminal_name_var,
       max(as_text) FILTER (column_name = 'card_number_var') AS card_number_var,
       max(as_text) FILTER (column_name = 'card_type_var') AS card_type_var,
       max(as_whole) FILTER (column_name = 'balance_before_int') AS balance_before_int,
       max(as_whole) FILTER (column_name = 'fare_int') AS fare_int,
       max(as_whole) FILTER (column_name = 'balance_after_int') AS balance_after_int,
       max(as_text) FILTER (column_name = 'transcode_txt') AS transcode_txt,
       max(as_flag) FILTER (column_name = 'gate_in_boo') AS gate_in_boo,
       max(as_number) FILTER (column_name = 'p_latitude_flo') AS p_latitude_flo,
       max(as_number) FILTER (column_name = 'p_longitude_flo') AS p_longitude_flo,
       max(as_text) FILTER (column_name = 'status_var') AS status_var,
       max(as_flag) FILTER (column_name = 'free_service_boo') AS free_service_boo,
       max(as_time) FILTER (column_name = 'insert_on_dtm') AS insert_on_dtm,
       bool_and(is_readable) AS is_readable
FROM delivered_fields
GROUP BY feed, line_no
