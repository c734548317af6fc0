SELECT
    message_id, CAST(arrived_at AS DATE) AS arrival_date, clock_time, elapsed_ms,
    co, co2, hc, nox, pmx, x, y, zone
FROM ems_reports
