SELECT *,
       CASE WHEN regexp_full_match(tanggal_realisasi, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND tanggal_realisasi NOT LIKE '%/0000'
            THEN CAST(try_strptime(tanggal_realisasi, '%m/%d/%Y') AS DATE) END AS tanggal
FROM realisasi_bus
