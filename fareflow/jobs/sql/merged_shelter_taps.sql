-- uses: merged_taps
SELECT * EXCLUDE (origin, feed, armada_id_var, no_body_var) FROM merged_taps WHERE feed = 'halte'
