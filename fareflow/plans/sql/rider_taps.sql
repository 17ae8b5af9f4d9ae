-- Accepted taps with a card and a time, numbered per card over both feeds and within each.
-- uses: accepted_taps
SELECT *,
       row_number() OVER (
           PARTITION BY card_number_var ORDER BY waktu_transaksi, feed, line_no) AS card_step,
       row_number() OVER (
           PARTITION BY card_number_var, feed ORDER BY waktu_transaksi, line_no) AS feed_step
FROM accepted_taps
WHERE card_number_var IS NOT NULL AND waktu_transaksi IS NOT NULL
