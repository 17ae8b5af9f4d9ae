-- uses: scan_table
SELECT feed, line_no,
       CASE feed WHEN 'halte' THEN coalesce(shelter_name_var, 'UNKNOWN') END AS shelter_name_var,
       coalesce(card_type_var, 'UNKNOWN') AS card_type_var,
       coalesce(balance_before_int, 0) AS balance_before_int,
       coalesce(fare_int, 0) AS fare_int,
       coalesce(balance_after_int, 0) AS balance_after_int,
       coalesce(gate_in_boo, true) AS gate_in_boo,
       coalesce(free_service_boo, true) AS free_service_boo
FROM scan_table
