-- The standard id of every vehicle spelling in the tables; null is a spelling too.
SELECT spelling,
       CASE WHEN letters <> '' AND digits <> ''
            THEN left(letters, 3) || '-' || repeat('0', greatest(3 - length(digits), 0)) || digits
            ELSE stripped END AS vehicle_id
FROM (
    SELECT spelling,
           regexp_replace(upper(spelling),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS stripped,
           regexp_extract(stripped, '[A-Z]+') AS letters,
           regexp_extract(stripped, '\p{Nd}+') AS digits
    FROM (
        SELECT no_body_var AS spelling FROM transaksi_bus
        UNION SELECT bus_body_no FROM realisasi_bus
    )
)
