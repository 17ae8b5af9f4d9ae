-- uses: shelter_entries
SELECT shelter_name, tanggal, count(*) AS entries,
       first(waktu_transaksi ORDER BY held DESC, waktu_transaksi) AS peak_start,
       max(held) AS peak_entries
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY shelter_name, tanggal ORDER BY epoch_us(waktu_transaksi)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS held
    FROM shelter_entries
)
GROUP BY shelter_name, tanggal
