-- uses: published_reports
SELECT tanggal, group_key AS card_type, gate_in_boo, jumlah_pelanggan, total_amount
FROM published_reports
WHERE report = 'by_card_type'
