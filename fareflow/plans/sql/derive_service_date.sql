-- uses: scan_table
SELECT feed, line_no, waktu_transaksi, CAST(waktu_transaksi AS DATE) AS tanggal FROM scan_table
