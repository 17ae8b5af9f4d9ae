-- uses: rider_taps
WITH visits AS (
    SELECT DISTINCT card_number_var AS card, tanggal AS visited,
           min(tanggal) OVER (PARTITION BY card_number_var) AS joined
    FROM rider_taps
)
SELECT tanggal,
       count(DISTINCT card) FILTER (joined = tanggal) AS new_cards,
       count(DISTINCT card) FILTER (visited = tanggal) AS cards_1d,
       count(DISTINCT card) FILTER (visited > tanggal - 7) AS cards_7d,
       count(DISTINCT card) AS cards_28d
FROM (SELECT DISTINCT tanggal FROM rider_taps)
JOIN visits ON visited BETWEEN tanggal - 27 AND tanggal
GROUP BY tanggal
