-- What segments are learned from.
-- uses: rider_taps
SELECT card_number_var,
       avg((isodow(tanggal) > 5)::INTEGER) AS weekend_share,
       avg((hour(waktu_transaksi) < 9)::INTEGER) AS morning_share,
       avg((hour(waktu_transaksi) >= 16)::INTEGER) AS evening_share,
       avg((feed = 'bus')::INTEGER) AS bus_share
FROM rider_taps
WHERE is_entry
GROUP BY ALL
HAVING count(*) >= 5
