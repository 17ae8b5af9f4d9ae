-- uses: merged_taps
SELECT * EXCLUDE (origin, feed, shelter_name_var, terminal_name_var)
FROM merged_taps
WHERE feed = 'bus'
