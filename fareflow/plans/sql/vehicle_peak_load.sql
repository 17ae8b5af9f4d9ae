-- uses: complete_trips
WITH rides AS (
    SELECT origin AS vehicle_id, CAST(entry_time AS DATE) AS tanggal,
           entry_line_no, entry_time, exit_time
    FROM complete_trips
    WHERE feed = 'bus' AND origin = destination
), loads AS (
    SELECT vehicle_id, tanggal, a.entry_line_no, a.entry_time, count(*) AS aboard
    FROM rides a
    JOIN rides b USING (vehicle_id, tanggal)
    WHERE a.entry_time BETWEEN b.entry_time AND b.exit_time
    GROUP BY ALL
)
SELECT vehicle_id, tanggal, count(*) AS trips, max(aboard) AS peak_load,
       first(entry_time ORDER BY aboard DESC, entry_time) AS peak_time
FROM loads
GROUP BY vehicle_id, tanggal
