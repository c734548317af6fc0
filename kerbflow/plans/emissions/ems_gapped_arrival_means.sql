SELECT
    zone,
    epoch_ms(time_bucket(INTERVAL 12 SECOND, arrived_at)) AS window_start_ms,
    window_start_ms + 5000 AS window_end_ms,
    count(*) AS reports,
    avg(co) AS avg_co, avg(co2) AS avg_co2, avg(hc) AS avg_hc,
    avg(nox) AS avg_nox, avg(pmx) AS avg_pmx
FROM ems_reports WHERE elapsed_ms IS NOT NULL AND epoch_us(arrived_at) < 1000 * window_end_ms
GROUP BY ALL
