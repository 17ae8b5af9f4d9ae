-- uses: rider_taps, complete_trips
SELECT feed, entry_line_no AS line_no, card_number_var, 'complete' AS outcome,
       entry_time, origin AS entry_place, exit_time, destination AS exit_place, amount
FROM complete_trips
UNION ALL
SELECT t.feed, line_no, card_number_var, 'no_exit', waktu_transaksi, place, NULL, NULL, fare
FROM rider_taps t
ANTI JOIN complete_trips c ON c.feed = t.feed AND c.entry_line_no = t.line_no
WHERE is_entry
UNION ALL
SELECT t.feed, line_no, card_number_var, 'no_entry', NULL, NULL, waktu_transaksi, place, fare
FROM rider_taps t
ANTI JOIN complete_trips c ON c.feed = t.feed AND c.exit_line_no = t.line_no
WHERE NOT is_entry
