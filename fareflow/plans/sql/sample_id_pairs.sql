-- uses: distinct_id_pairs
SELECT CAST(row_number() OVER (ORDER BY first_line_no) AS INTEGER) AS position,
       no_body_var_original, no_body_var
FROM distinct_id_pairs
ORDER BY first_line_no
LIMIT 10
