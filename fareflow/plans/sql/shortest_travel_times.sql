-- uses: od_matrix
WITH RECURSIVE best (origin, destination, seconds, legs) USING KEY (origin, destination) AS (
    SELECT origin, destination, median_seconds, 1 FROM od_matrix
    UNION ALL
    (SELECT DISTINCT ON (p.origin, e.destination)
            p.origin, e.destination, p.seconds + e.median_seconds AS total, p.legs + 1 AS hops
     FROM best p
     JOIN od_matrix e ON e.origin = p.destination AND e.destination <> p.origin
     LEFT JOIN recurring.best known ON known.origin = p.origin AND known.destination = e.destination
     WHERE known.seconds IS NULL OR p.seconds + e.median_seconds < known.seconds
     ORDER BY total, hops)
)
SELECT origin, destination, seconds, legs, median_seconds AS direct_seconds
FROM best
LEFT JOIN od_matrix USING (origin, destination)
