-- The taps that count.
-- uses: first_copies
SELECT * FROM first_copies WHERE status_var = 'S'
