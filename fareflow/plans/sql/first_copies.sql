-- The first row of each tap id in its feed, with the derived columns that queries share.
-- uses: scan_table, vehicle_ids
SELECT t.*,
       CAST(waktu_transaksi AS DATE) AS tanggal,
       coalesce(gate_in_boo, true) AS is_entry,
       coalesce(fare_int, 0) AS fare,
       coalesce(card_type_var, 'UNKNOWN') AS card_type,
       v.vehicle_id,
       CASE feed WHEN 'bus' THEN v.vehicle_id ELSE shelter_name_var END AS place,
       abs(p_latitude_flo) <= 90 AND abs(p_longitude_flo) <= 180
           AND NOT (p_latitude_flo = 0 AND p_longitude_flo = 0) AS is_located
FROM scan_table t
SEMI JOIN (SELECT feed, min(line_no) AS line_no FROM scan_table GROUP BY feed, uuid)
    USING (feed, line_no)
LEFT JOIN vehicle_ids v ON v.spelling = t.no_body_var
