-- uses: accepted_taps, job_reports
SELECT dataset, tanggal, count(*) AS row_count, sum(amount)::BIGINT AS total_amount
FROM (
    SELECT feed AS dataset, tanggal, fare AS amount FROM accepted_taps
    UNION ALL
    SELECT report, tanggal, total_amount FROM job_reports
)
GROUP BY ALL
