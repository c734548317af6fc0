SELECT
    road AS lane, zone,
    epoch_ms(date_trunc('second', arrived_at)) - age_ms AS window_start_ms,
    window_start_ms + 5000 AS window_end_ms,
    count(*) AS reports
FROM (SELECT *, unnest(range(0, 5000, 1000)) AS age_ms FROM fcd_reports)
WHERE elapsed_ms IS NOT NULL
GROUP BY ALL
