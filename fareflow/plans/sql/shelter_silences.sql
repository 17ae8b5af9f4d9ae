SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS seconds
FROM (
    SELECT shelter_name_var AS shelter_name,
           lag(waktu_transaksi) OVER (
               PARTITION BY shelter_name_var, CAST(waktu_transaksi AS DATE)
               ORDER BY waktu_transaksi) AS silent_from,
           waktu_transaksi AS silent_until
    FROM transaksi_halte
    WHERE shelter_name_var IS NOT NULL
      AND CAST(waktu_transaksi AS TIME) >= '05:00:00' AND CAST(waktu_transaksi AS TIME) < '22:00:00'
)
WHERE silent_until >= silent_from + INTERVAL 3 HOUR
