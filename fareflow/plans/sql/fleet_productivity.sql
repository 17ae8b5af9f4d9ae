-- uses: accepted_taps
SELECT *, boardings / vehicle_days AS boardings_per_vehicle_day
FROM (
    SELECT coalesce(armada_id_var, 'UNKNOWN') AS fleet_id,
           date_trunc('week', tanggal)::DATE AS week_start,
           count(DISTINCT vehicle_id) AS vehicles,
           count(DISTINCT row(vehicle_id, tanggal)) AS vehicle_days,
           count(*) FILTER (is_entry) AS boardings,
           sum(fare)::BIGINT AS total_amount
    FROM accepted_taps
    WHERE tanggal IS NOT NULL AND vehicle_id IS NOT NULL
    GROUP BY ALL
)
