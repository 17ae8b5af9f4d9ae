-- uses: job_reports
SELECT *, row_number() OVER (
    PARTITION BY report
    ORDER BY tanggal, CASE report WHEN 'by_tarif' THEN try_cast(group_key AS BIGINT) END,
             group_key, route_name, gate_in_boo) AS position
FROM job_reports
