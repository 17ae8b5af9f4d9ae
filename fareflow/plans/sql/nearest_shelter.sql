-- uses: accepted_taps
WITH located AS (
    SELECT *, radians(p_latitude_flo) AS lat, radians(p_longitude_flo) AS lon
    FROM accepted_taps
    WHERE is_located
), shelters AS (
    SELECT shelter_name_var AS shelter_name,
           list(lat ORDER BY lat)[(count(*) + 1) // 2] AS site_lat,
           list(lon ORDER BY lon)[(count(*) + 1) // 2] AS site_lon
    FROM located
    WHERE shelter_name_var IN (SELECT shelter_name_var FROM shelter_corridor)
    GROUP BY shelter_name_var
), distances AS (
    SELECT line_no, shelter_name,
           2 * 6371000 * asin(least(1, sqrt(sin((lat - site_lat) / 2) ^ 2
               + cos(lat) * cos(site_lat) * sin((lon - site_lon) / 2) ^ 2))) AS metres
    FROM located
    JOIN shelters ON site_lat BETWEEN lat - 0.001 AND lat + 0.001
    WHERE feed = 'bus'
)
SELECT t.line_no, shelter_name, metres
FROM located t
LEFT JOIN distances d ON d.line_no = t.line_no AND metres <= 500
WHERE feed = 'bus'
QUALIFY row_number() OVER (
    PARTITION BY t.line_no ORDER BY (metres * 1e6)::BIGINT, shelter_name) = 1
