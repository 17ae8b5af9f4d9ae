-- uses: scan_table
SELECT * FROM scan_table
