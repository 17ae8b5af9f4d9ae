-- uses: delivered_fields
SELECT feed, line_no, column_name, raw_value FROM delivered_fields WHERE NOT is_readable
