-- uses: accepted_taps
SELECT tanggal, corridor_code, corridor_name, is_entry AS gate_in_boo,
       count(card_number_var) AS jumlah_pelanggan, sum(fare)::BIGINT AS total_amount
FROM accepted_taps
LEFT JOIN (
    SELECT DISTINCT shelter_name_var, corridor_code,
           min(corridor_name) OVER (PARTITION BY corridor_code) AS corridor_name
    FROM shelter_corridor
    WHERE corridor_code IS NOT NULL
) USING (shelter_name_var)
WHERE feed = 'halte' AND tanggal IS NOT NULL
GROUP BY ALL
