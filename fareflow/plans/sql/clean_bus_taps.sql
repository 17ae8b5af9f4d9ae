-- uses: accepted_taps
SELECT line_no, uuid, waktu_transaksi, armada_id_var, vehicle_id AS no_body_var, card_number_var,
       card_type AS card_type_var, coalesce(balance_before_int, 0) AS balance_before_int,
       fare AS fare_int, coalesce(balance_after_int, 0) AS balance_after_int, transcode_txt,
       is_entry AS gate_in_boo, p_latitude_flo, p_longitude_flo, status_var,
       coalesce(free_service_boo, true) AS free_service_boo, insert_on_dtm,
       t.no_body_var AS no_body_var_original, tanggal
FROM accepted_taps t
WHERE feed = 'bus'
