-- uses: vehicle_ids
SELECT line_no, vehicle_id FROM transaksi_bus LEFT JOIN vehicle_ids ON spelling = no_body_var
