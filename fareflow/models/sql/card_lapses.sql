-- The cards that are scored on the default date, and whether they then lapsed.
-- uses: rider_taps
SELECT card_number_var,
       count(*) FILTER (tanggal BETWEEN '2026-03-09' AND '2026-03-22') AS recent_taps,
       count(*) FILTER (tanggal BETWEEN '2026-03-23' AND '2026-04-05') = 0 AS lapsed
FROM rider_taps
GROUP BY ALL
HAVING recent_taps > 0
