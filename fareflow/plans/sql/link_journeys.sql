-- uses: rider_taps
WITH marked AS (
    SELECT *, coalesce(
        waktu_transaksi
        > lag(waktu_transaksi) OVER (PARTITION BY card_number_var ORDER BY card_step)
            + if(is_entry, INTERVAL 45 MINUTE, INTERVAL 3 HOUR), true) AS opens
    FROM rider_taps
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY card_number_var ORDER BY card_step) AS journey_no
    FROM marked
)
SELECT card_number_var, journey_no,
       min(waktu_transaksi) AS started_at, max(waktu_transaksi) AS ended_at, count(*) AS taps,
       count(*) FILTER (is_entry AND feed = 'bus') AS bus_boardings,
       count(*) FILTER (is_entry AND feed = 'halte') AS shelter_boardings,
       sum(fare)::BIGINT AS amount
FROM numbered
GROUP BY ALL
