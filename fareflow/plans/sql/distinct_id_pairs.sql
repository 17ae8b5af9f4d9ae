-- uses: first_copies
SELECT min(line_no) AS first_line_no, t.no_body_var AS no_body_var_original,
       vehicle_id AS no_body_var
FROM first_copies t
WHERE feed = 'bus'
GROUP BY t.no_body_var, vehicle_id
