SELECT
    vehicle_id, reported_at, CAST(reported_at AS DATE) AS report_date, report_id, arrived_at,
    lane, pos, speed, angle, vehicle_type, x, y
FROM latest_records WHERE feed = 'fcd'
