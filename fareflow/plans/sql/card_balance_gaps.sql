-- uses: rider_taps
SELECT b.feed, b.line_no, b.card_number_var, b.waktu_transaksi,
       b.balance_before_int - a.balance_after_int AS balance_change,
       if(balance_change > 0, 'top_up', 'loss') AS kind
FROM rider_taps a
JOIN rider_taps b ON b.card_number_var = a.card_number_var AND b.card_step = a.card_step + 1
WHERE b.balance_before_int <> a.balance_after_int
