-- uses: scan_table
SELECT feed, line_no, column_name, found
FROM (
    SELECT feed, line_no, length(COLUMNS('^(uuid|.*_var|.*_txt)$')) AS '\0', COLUMNS('_int$')
    FROM scan_table
) UNPIVOT (found FOR column_name IN (COLUMNS(* EXCLUDE (feed, line_no))))
WHERE found < -2147483648 OR found > CASE
    WHEN suffix(column_name, '_int') THEN 2147483647
    WHEN column_name IN ('uuid', 'shelter_name_var', 'terminal_name_var') THEN 255
    WHEN column_name = 'card_number_var' THEN 100
    WHEN column_name = 'status_var' THEN 10
    ELSE 50 END
