SELECT *, total_rows - distinct_ids AS duplicate_rows
FROM (
    SELECT 'bus' AS feed, count(*) AS total_rows, count(DISTINCT [uuid]) AS distinct_ids
    FROM transaksi_bus
    UNION ALL
    SELECT 'halte', count(*), count(DISTINCT [uuid]) FROM transaksi_halte
)
