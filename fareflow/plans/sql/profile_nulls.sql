-- uses: first_copies
SELECT feed, column_name, count(*) AS null_count
FROM (
    SELECT feed,
           COLUMNS('^(uuid|waktu_transaksi|card_.*_var|.*_int|.*_txt|status_var|.*_dtm)$')
               IS NULL AS '\0',
           coalesce(isnan(COLUMNS('^.*_flo$')), true) AS '\0',
           feed = 'bus' AND COLUMNS('^(armada_id|no_body)_var$') IS NULL AS '\0',
           feed = 'halte' AND COLUMNS('^(shelter|terminal)_name_var$') IS NULL AS '\0',
           feed = 'bus' AND no_body_var IS NULL AS no_body_var_original
    FROM first_copies
) UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (feed))))
WHERE is_missing
GROUP BY ALL
