-- Both staged tap tables in one layout.
SELECT 'bus' AS feed, * FROM transaksi_bus
UNION ALL BY NAME
SELECT 'halte' AS feed, * FROM transaksi_halte
