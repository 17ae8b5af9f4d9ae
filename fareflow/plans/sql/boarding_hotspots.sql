-- uses: accepted_taps
WITH RECURSIVE cells AS (
    SELECT floor(p_latitude_flo * 5000)::BIGINT AS cell_y,
           floor(p_longitude_flo * 5000)::BIGINT AS cell_x, count(*) AS boardings
    FROM accepted_taps
    WHERE feed = 'bus' AND is_entry AND is_located
    GROUP BY ALL
), dense AS (
    SELECT * FROM cells
    WHERE boardings >= 2 AND boardings * 20000 >= (SELECT sum(boardings) FROM cells)
), reached AS (
    SELECT cell_y, cell_x, cell_y AS to_y, cell_x AS to_x, boardings AS to_boardings FROM dense
    UNION
    SELECT r.cell_y, r.cell_x, d.cell_y, d.cell_x, d.boardings
    FROM reached r
    JOIN dense d
      ON d.cell_y BETWEEN to_y - 1 AND to_y + 1 AND d.cell_x BETWEEN to_x - 1 AND to_x + 1
)
SELECT cell_y, cell_x, boardings, min(to_y) AS hotspot_y,
       first(to_x ORDER BY to_y, to_x) AS hotspot_x, sum(to_boardings)::BIGINT AS hotspot_boardings
FROM dense
JOIN reached USING (cell_y, cell_x)
GROUP BY cell_y, cell_x, boardings
