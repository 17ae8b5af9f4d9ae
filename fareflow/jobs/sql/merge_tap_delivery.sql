-- uses: merged_taps
SELECT feed, origin, line_no, uuid, waktu_transaksi, fare_int, status_var FROM merged_taps
