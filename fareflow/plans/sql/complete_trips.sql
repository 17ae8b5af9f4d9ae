-- Entries that are directly followed by an exit within three hours.
-- uses: rider_taps
SELECT a.feed, a.line_no AS entry_line_no, b.line_no AS exit_line_no, a.card_number_var,
       a.waktu_transaksi AS entry_time, b.waktu_transaksi AS exit_time,
       a.place AS origin, b.place AS destination, a.fare + b.fare AS amount,
       (epoch_us(b.waktu_transaksi) - epoch_us(a.waktu_transaksi)) // 1000000 AS seconds
FROM rider_taps a
JOIN rider_taps b
  ON b.feed = a.feed AND b.card_number_var = a.card_number_var AND b.feed_step = a.feed_step + 1
WHERE a.is_entry AND NOT b.is_entry AND b.waktu_transaksi <= a.waktu_transaksi + INTERVAL 3 HOUR
