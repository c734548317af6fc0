SELECT
    vehicle, message_id, clock_time AS reported_at, road, numbers[7] AS speed, x, y, zone,
    count(*) OVER (PARTITION BY vehicle) AS reports
FROM fcd_reports
WHERE clock_time IS NOT NULL AND vehicle <> ''
QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY clock_time DESC, message_id DESC) = 1
