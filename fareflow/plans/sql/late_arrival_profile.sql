-- uses: accepted_taps
SELECT feed, tanggal, count(*) AS taps,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
       max(lag) AS max_lag,
       count(*) FILTER (lag < 0) AS clock_ahead,
       count(*) FILTER (insert_on_dtm > tanggal + INTERVAL 31 HOUR) AS missed_run
FROM (
    SELECT *, floor((epoch_us(insert_on_dtm) - epoch_us(waktu_transaksi)) / 1e6)::BIGINT AS lag
    FROM accepted_taps
)
WHERE lag IS NOT NULL
GROUP BY feed, tanggal
