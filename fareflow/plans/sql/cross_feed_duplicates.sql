-- uses: accepted_taps
SELECT uuid, b.line_no AS bus_line_no, h.line_no AS halte_line_no,
       b.fare AS bus_fare, h.fare AS halte_fare,
       coalesce(b.card_number_var = h.card_number_var, false) AS same_card
FROM accepted_taps b
JOIN accepted_taps h USING (uuid)
WHERE b.feed = 'bus' AND h.feed = 'halte'
