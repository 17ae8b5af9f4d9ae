-- uses: accepted_taps
SELECT feed, line_no, tanggal, card_type, fare AS tarif, is_entry AS gate_in_boo,
       CAST(card_number_var IS NOT NULL AS BIGINT) AS jumlah_pelanggan, fare AS total_amount
FROM accepted_taps
