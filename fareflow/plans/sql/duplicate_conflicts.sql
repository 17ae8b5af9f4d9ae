-- uses: scan_table
SELECT feed, uuid, count(*) AS copies, min(line_no) AS kept_line_no,
       count(DISTINCT row(waktu_transaksi, card_number_var, fare_int, status_var)) AS versions,
       NOT first(succeeded ORDER BY line_no) AND bool_or(succeeded) AS hidden_success,
       count(DISTINCT CAST(waktu_transaksi AS DATE)) > 1 AS crosses_dates
FROM (SELECT *, status_var IS NOT DISTINCT FROM 'S' AS succeeded FROM scan_table)
WHERE uuid IS NOT NULL
GROUP BY feed, uuid
HAVING count(*) > 1
