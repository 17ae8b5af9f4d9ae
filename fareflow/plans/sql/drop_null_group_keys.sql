-- uses: accepted_taps
SELECT feed, line_no, tanggal, card_type, is_entry AS gate_in_boo
FROM accepted_taps
WHERE tanggal IS NOT NULL
