-- uses: first_copies
SELECT feed, line_no, uuid, waktu_transaksi, status_var FROM first_copies
