-- uses: rider_taps
WITH streaks AS (
    SELECT card_number_var, count(DISTINCT tanggal) AS days
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY card_number_var ORDER BY tanggal) AS day_no
        FROM rider_taps
    )
    GROUP BY card_number_var, tanggal - day_no::INTEGER
), usual AS (
    SELECT card_number_var, card_type_var AS usual_type
    FROM rider_taps
    WHERE card_type_var IS NOT NULL
    GROUP BY card_number_var, card_type_var
    QUALIFY row_number() OVER (
        PARTITION BY card_number_var ORDER BY count(*) DESC, card_type_var) = 1
)
SELECT card_number_var, min(waktu_transaksi) AS first_tap, max(waktu_transaksi) AS last_tap,
       count(*) AS taps, count(*) FILTER (feed = 'bus') AS bus_taps,
       count(DISTINCT tanggal) AS active_days, max(longest) AS longest_streak,
       sum(fare)::BIGINT AS total_amount, coalesce(max(usual_type), 'UNKNOWN') AS card_type
FROM rider_taps
JOIN (SELECT card_number_var, max(days) AS longest FROM streaks GROUP BY ALL)
    USING (card_number_var)
LEFT JOIN usual USING (card_number_var)
GROUP BY card_number_var
