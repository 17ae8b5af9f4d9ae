-- DuckDB's levenshtein counts bytes, so each pair is first respelled in an alphabet of its own.
-- uses: accepted_taps
WITH unlisted AS (
    SELECT shelter_name_var AS raw_name, count(*) AS taps
    FROM accepted_taps
    ANTI JOIN shelter_corridor USING (shelter_name_var)
    WHERE shelter_name_var IS NOT NULL
    GROUP BY ALL
), spelled AS (
    SELECT raw_name, shelter_name_var AS matched_name,
           trim(lower(raw_name), ' ') AS typed, trim(lower(shelter_name_var), ' ') AS meant,
           list_distinct(string_split(typed || meant, '')) AS letters
    FROM unlisted
    JOIN shelter_corridor ON shelter_name_var <> raw_name
), compared AS (
    SELECT raw_name, matched_name,
           array_to_string(letters, '') AS wide,
           array_to_string([chr(i::INTEGER + 1) FOR i IN range(len(letters))], '') AS narrow,
           levenshtein(translate(typed, wide, narrow), translate(meant, wide, narrow)) AS distance
    FROM spelled
)
SELECT u.raw_name, taps, matched_name, distance::INTEGER AS distance
FROM unlisted u
LEFT JOIN compared c ON c.raw_name = u.raw_name AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY u.raw_name ORDER BY distance, matched_name) = 1
