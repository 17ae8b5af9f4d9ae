-- uses: typed_deliveries
SELECT feed, line_no, gate_in_boo, free_service_boo FROM typed_deliveries
