-- The trips whose duration is predicted from the default date on.
-- uses: network_trips
SELECT entry_line_no AS line_no, entry_time, origin, destination, seconds AS actual_seconds
FROM network_trips
WHERE entry_time >= '2026-03-30'
