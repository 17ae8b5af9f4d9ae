-- The first row of each tap id in a tap table followed by its readable delivered rows.
-- uses: typed_deliveries
SELECT *
FROM (
    SELECT 'staged' AS origin, 'bus' AS feed, * FROM transaksi_bus
    UNION ALL BY NAME
    SELECT 'staged' AS origin, 'halte' AS feed, * FROM transaksi_halte
    UNION ALL BY NAME
    SELECT 'delivery' AS origin, * EXCLUDE (is_readable) FROM typed_deliveries WHERE is_readable
)
QUALIFY row_number() OVER (PARTITION BY feed, uuid ORDER BY origin = 'delivery', line_no) = 1
