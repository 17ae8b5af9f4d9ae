-- uses: accepted_taps
SELECT tanggal, card_type, is_entry AS gate_in_boo,
       count(card_number_var) AS jumlah_pelanggan, sum(fare)::BIGINT AS total_amount
FROM accepted_taps
WHERE tanggal IS NOT NULL
GROUP BY ALL
