-- Shelter trips between two different listed shelters.
-- uses: complete_trips
SELECT *
FROM complete_trips
WHERE feed = 'halte' AND origin <> destination
  AND origin IN (SELECT shelter_name_var FROM shelter_corridor)
  AND destination IN (SELECT shelter_name_var FROM shelter_corridor)
