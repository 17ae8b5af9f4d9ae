-- uses: accepted_taps
SELECT CAST(3 - grouping(month_start) - grouping(feed) - grouping(card_type) AS INTEGER) AS depth,
       month_start, feed, card_type, count(*) AS taps,
       count(*) FILTER (is_entry AND free_service_boo IS NOT false) AS free_entries,
       count(DISTINCT card_number_var) AS cards, sum(fare)::BIGINT AS total_amount
FROM (SELECT *, date_trunc('month', tanggal)::DATE AS month_start FROM accepted_taps)
WHERE tanggal IS NOT NULL
GROUP BY ROLLUP (month_start, feed, card_type)
HAVING count(*) > 0
