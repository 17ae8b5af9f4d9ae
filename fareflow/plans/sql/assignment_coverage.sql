-- uses: dated_assignments, vehicle_takings
SELECT tanggal, vehicle_id,
       CASE WHEN min(taps) > 0 THEN 'unassigned'
            WHEN max(taps) = 0 THEN 'idle'
            ELSE 'matched' END AS coverage,
       sum(taps)::BIGINT AS taps, sum(total_amount)::BIGINT AS total_amount
FROM (
    SELECT * FROM vehicle_takings
    UNION ALL
    SELECT tanggal, vehicle_id, 0, 0 FROM dated_assignments
)
WHERE vehicle_id IS NOT NULL
  AND tanggal IN (SELECT tanggal FROM vehicle_takings WHERE vehicle_id IS NOT NULL)
GROUP BY tanggal, vehicle_id
