-- uses: first_copies
SELECT *, failures / attempts AS failure_rate,
       sum(failures) OVER whole_feed / sum(attempts) OVER whole_feed AS feed_rate
FROM (
    SELECT feed,
           coalesce(if(feed = 'bus', armada_id_var, shelter_name_var), 'UNKNOWN') AS site,
           coalesce(if(feed = 'bus', vehicle_id, terminal_name_var), 'UNKNOWN') AS reader,
           date_trunc('week', tanggal)::DATE AS week_start,
           count(*) AS attempts,
           count(*) FILTER (status_var IS DISTINCT FROM 'S') AS failures
    FROM first_copies
    WHERE tanggal IS NOT NULL
    GROUP BY ALL
)
WINDOW whole_feed AS (PARTITION BY feed, week_start)
