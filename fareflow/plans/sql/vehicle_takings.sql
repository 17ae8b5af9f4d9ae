-- Accepted bus taps and their fares per vehicle and date.
-- uses: accepted_taps
SELECT tanggal, vehicle_id, count(*) AS taps, sum(fare)::BIGINT AS total_amount
FROM accepted_taps
WHERE feed = 'bus' AND tanggal IS NOT NULL
GROUP BY ALL
