-- uses: published_reports
SELECT tanggal, group_key::INTEGER AS tarif, gate_in_boo, jumlah_pelanggan, total_amount,
       unnest([TIMESTAMP '2026-04-06 07:00:00', TIMESTAMP '2026-04-07 07:00:00']) AS created_at
FROM published_reports
WHERE report = 'by_tarif'
