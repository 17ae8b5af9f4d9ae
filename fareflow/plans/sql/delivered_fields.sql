-- One row per field of both deliveries, with its value under each type and whether it is readable.
SELECT *,
       CASE WHEN raw_value NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN raw_value END AS as_text,
       CASE WHEN raw_value NOT LIKE '0000%' AND regexp_full_match(raw_value,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(raw_value AS TIMESTAMP) END AS as_time,
       CASE WHEN regexp_full_match(raw_value, '-?\d+(\.\d+)?')
            THEN try_cast(raw_value AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(raw_value, '-?\d+(\.0+)?')
            THEN try_cast(split_part(raw_value, '.', 1) AS BIGINT) END AS as_whole,
       NOT coalesce(lower(raw_value) = 'false' OR as_number = 0, false) AS as_flag,
       as_text IS NULL OR CASE
           WHEN column_name IN ('waktu_transaksi', 'insert_on_dtm') THEN as_time IS NOT NULL
           WHEN suffix(column_name, '_int') THEN as_whole IS NOT NULL
           WHEN suffix(column_name, '_flo') THEN as_number IS NOT NULL
           ELSE true END AS is_readable
FROM (
    SELECT 'bus' AS feed, * FROM bus_delivery
    UNION ALL BY NAME
    SELECT 'halte' AS feed, * FROM halte_delivery
) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (feed, line_no))))
