-- uses: vehicle_ids
SELECT line_no, t.no_body_var AS no_body_var_original, vehicle_id AS no_body_var
FROM transaksi_bus t
LEFT JOIN vehicle_ids ON spelling = t.no_body_var
