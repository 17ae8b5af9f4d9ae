-- uses: accepted_taps
SELECT feed, line_no, uuid, waktu_transaksi, status_var FROM accepted_taps
