-- uses: rider_taps
WITH cohorts AS (
    SELECT card_number_var, date_trunc('week', min(tanggal))::DATE AS cohort_week
    FROM rider_taps
    GROUP BY card_number_var
)
SELECT *, cards / cohort_size AS retention
FROM (
    SELECT cohort_week, CAST((tanggal - cohort_week) // 7 AS INTEGER) AS weeks_later,
           count(DISTINCT card_number_var) AS cards
    FROM rider_taps
    JOIN cohorts USING (card_number_var)
    GROUP BY ALL
)
JOIN (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_week)
