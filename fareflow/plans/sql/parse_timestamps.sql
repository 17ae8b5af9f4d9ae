-- uses: typed_deliveries
SELECT feed, line_no, waktu_transaksi, insert_on_dtm FROM typed_deliveries
