-- uses: rider_taps, complete_trips
WITH entries AS (
    SELECT line_no, card_number_var, place AS origin,
           lead(line_no) OVER same_day IS NOT NULL AS has_next,
           lead(place) OVER same_day AS next_place,
           first_value(place) OVER same_day AS first_place
    FROM rider_taps
    WHERE feed = 'halte' AND is_entry
    WINDOW same_day AS (PARTITION BY card_number_var, tanggal ORDER BY feed_step)
)
SELECT line_no, card_number_var, origin,
       CASE WHEN if(has_next, next_place, first_place) <> origin
            THEN if(has_next, next_place, first_place) END AS destination,
       CASE WHEN destination IS NULL THEN 'unresolved'
            WHEN has_next THEN 'next_entry'
            ELSE 'first_entry' END AS basis
FROM entries
WHERE line_no NOT IN (SELECT entry_line_no FROM complete_trips WHERE feed = 'halte')
