-- uses: accepted_taps
SELECT feed,
       coalesce(if(feed = 'bus', armada_id_var, shelter_name_var), 'UNKNOWN') AS site,
       coalesce(if(feed = 'bus', vehicle_id, terminal_name_var), 'UNKNOWN') AS reader,
       CAST(insert_on_dtm AS DATE) AS stored_on,
       if(waktu_transaksi > insert_on_dtm, 'fast', 'reset') AS fault,
       count(*) AS taps, sum(fare)::BIGINT AS total_amount
FROM accepted_taps
WHERE waktu_transaksi
    NOT BETWEEN insert_on_dtm - INTERVAL 30 DAY AND insert_on_dtm + INTERVAL 5 MINUTE
GROUP BY ALL
