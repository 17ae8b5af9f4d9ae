-- uses: network_trips
SELECT origin, destination, count(*) AS trips, count(DISTINCT card_number_var) AS cards,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds
FROM network_trips
GROUP BY origin, destination
