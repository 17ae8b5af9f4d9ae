-- uses: accepted_taps, od_matrix
WITH RECURSIVE gates AS (
    SELECT shelter_name_var, count(*) FILTER (is_entry) AS entries,
           count(*) FILTER (NOT is_entry) AS exits
    FROM accepted_taps
    GROUP BY ALL
), fitted AS (
    SELECT 0 AS sweep, origin, destination, trips, o.entries, d.exits, trips::DOUBLE AS fit
    FROM od_matrix
    JOIN gates o ON o.shelter_name_var = origin
    JOIN gates d ON d.shelter_name_var = destination
    UNION ALL
    SELECT sweep + 1, origin, destination, trips, entries, exits,
           half * entries / sum(half) OVER (PARTITION BY origin)
    FROM (SELECT *, fit * exits / sum(fit) OVER (PARTITION BY destination) AS half FROM fitted)
    WHERE sweep < 20
)
SELECT origin, destination, trips, fit AS expanded_trips FROM fitted WHERE sweep = 20
