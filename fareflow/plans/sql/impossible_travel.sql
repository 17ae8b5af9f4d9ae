-- uses: rider_taps
WITH moves AS (
    SELECT *, radians(p_latitude_flo) AS lat, radians(p_longitude_flo) AS lon,
           radians(lag(p_latitude_flo) OVER history) AS from_lat,
           radians(lag(p_longitude_flo) OVER history) AS from_lon,
           lag(waktu_transaksi) OVER history AS from_time
    FROM rider_taps
    WHERE is_located
    WINDOW history AS (PARTITION BY card_number_var ORDER BY card_step)
)
SELECT feed, line_no, card_number_var, waktu_transaksi,
       2 * 6371 * asin(least(1, sqrt(sin((lat - from_lat) / 2) ^ 2
           + cos(lat) * cos(from_lat) * sin((lon - from_lon) / 2) ^ 2))) AS km,
       (epoch_us(waktu_transaksi) - epoch_us(from_time)) // 1000000 AS seconds
FROM moves
WHERE km > 2 AND km > seconds * 100 / 3600
