-- uses: accepted_taps
SELECT feed, line_no, uuid, tanggal, place, card_number_var, fare FROM accepted_taps
