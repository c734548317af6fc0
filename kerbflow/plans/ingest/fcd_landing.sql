SELECT
    message_id, CAST(arrived_at AS DATE) AS arrival_date, clock_time, elapsed_ms,
    road AS lane, x, y, zone
FROM fcd_reports
