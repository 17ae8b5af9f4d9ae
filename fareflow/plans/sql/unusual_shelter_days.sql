-- Rows without a shelter name stand for the whole network.
-- uses: shelter_entries
WITH grid AS (
    SELECT shelter_name, unnest((SELECT list(DISTINCT tanggal) FROM shelter_entries)) AS tanggal
    FROM (SELECT DISTINCT shelter_name FROM shelter_entries)
), counted AS (
    SELECT tanggal, shelter_name, count(line_no) AS entries
    FROM grid
    LEFT JOIN shelter_entries USING (shelter_name, tanggal)
    GROUP BY GROUPING SETS ((tanggal, shelter_name), (tanggal))
), compared AS (
    SELECT day.tanggal, day.shelter_name, day.entries, count(*) AS weeks,
           median(past.entries::DOUBLE) AS usual, 1.4826 * mad(past.entries::DOUBLE) AS scatter
    FROM counted day
    JOIN counted past ON past.shelter_name IS NOT DISTINCT FROM day.shelter_name
        AND day.tanggal - past.tanggal IN (7, 14, 21, 28)
    GROUP BY ALL
), large AS (
    SELECT *, entries / nullif(usual, 0) - 1 AS change, sign(entries - usual) AS direction,
           (entries - usual)
               / sqrt(greatest((entries + usual) / 2, scatter ** 2) * (1 + 1 / weeks)) AS deviation,
           round(abs(deviation), 9) >= 4 AS is_sure
    FROM compared
    WHERE entries <> usual AND abs(entries - usual) >= usual / 4
)
SELECT own.tanggal, own.shelter_name, own.entries, own.usual, own.change, own.deviation,
       total.entries / total.usual - 1 AS network_change,
       if(network.is_sure, 'network', 'shelter') AS cause
FROM large own
JOIN compared total ON total.tanggal = own.tanggal AND total.shelter_name IS NULL
LEFT JOIN large network ON network.tanggal = own.tanggal AND network.shelter_name IS NULL
    AND network.direction = own.direction
WHERE own.shelter_name IS NOT NULL AND (own.is_sure OR network.is_sure)
