-- uses: accepted_taps
WITH dated AS (
    SELECT *, coalesce('card ' || card_number_var, feed || line_no) AS rider,
           if(feed = 'bus', coalesce(armada_id_var, 'UNKNOWN'), 'SHELTERS') AS fleet_id,
           row_number() OVER (ORDER BY waktu_transaksi, feed, line_no) AS step
    FROM accepted_taps
    WHERE waktu_transaksi IS NOT NULL
), marked AS (
    SELECT *, coalesce(
        waktu_transaksi > lag(waktu_transaksi) OVER (PARTITION BY rider ORDER BY step)
            + if(is_entry, INTERVAL 45 MINUTE, INTERVAL 3 HOUR), true) AS opens
    FROM dated
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY rider ORDER BY step) AS journey_no
    FROM marked
), journeys AS (
    SELECT *, min(tanggal) OVER journey AS started_on, sum(fare) OVER journey AS total,
           is_entry = bool_or(is_entry) OVER journey AS shares,
           count(*) OVER alike AS sharers, row_number() OVER (alike ORDER BY step) AS nth,
           (total % sharers + sharers) % sharers AS remaining
    FROM numbered
    WINDOW journey AS (PARTITION BY rider, journey_no),
           alike AS (PARTITION BY rider, journey_no, is_entry)
)
SELECT started_on AS tanggal, feed, fleet_id, count(*) FILTER (is_entry) AS boardings,
       sum(fare)::BIGINT AS collected,
       sum(if(shares, (total - remaining) // sharers + (nth <= remaining)::INT, 0))::BIGINT AS earned,
       earned - collected AS net_due
FROM journeys
GROUP BY started_on, feed, fleet_id
