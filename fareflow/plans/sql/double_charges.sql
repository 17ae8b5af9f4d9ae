-- uses: rider_taps
SELECT feed, line_no, lag(line_no) OVER charges AS previous_line_no,
       card_number_var, place, waktu_transaksi, fare_int AS refund
FROM rider_taps
WHERE is_entry AND fare_int > 0 AND place IS NOT NULL
WINDOW charges AS (PARTITION BY feed, card_number_var, place ORDER BY waktu_transaksi, line_no)
QUALIFY waktu_transaksi <= lag(waktu_transaksi) OVER charges + INTERVAL 60 SECOND
