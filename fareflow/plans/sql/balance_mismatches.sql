-- uses: accepted_taps
SELECT feed, line_no, card_number_var, fare_int,
       balance_before_int - balance_after_int AS deducted, deducted - fare_int AS difference
FROM accepted_taps
WHERE balance_before_int - balance_after_int <> fare_int
