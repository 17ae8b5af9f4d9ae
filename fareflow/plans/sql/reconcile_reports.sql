-- uses: accepted_taps, attribute_bus_taps
SELECT tanggal,
       sum(fare)::BIGINT AS total_amount,
       sum(if(feed = 'halte', fare, 0))::BIGINT AS shelter_amount,
       sum(if(times = 0, fare, 0))::BIGINT AS unrouted_amount,
       sum(if(times > 1, fare * (times - 1), 0))::BIGINT AS repeated_amount,
       sum(coalesce(fare * times, 0))::BIGINT AS route_amount
FROM accepted_taps
LEFT JOIN (
    SELECT 'bus' AS feed, line_no, count(*) FILTER (outcome = 'routed') AS times
    FROM attribute_bus_taps
    GROUP BY line_no
) USING (feed, line_no)
WHERE tanggal IS NOT NULL
GROUP BY tanggal
