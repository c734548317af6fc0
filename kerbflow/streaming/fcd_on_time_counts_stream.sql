SELECT
    road AS lane, zone, window_start_ms,
    count(*) FILTER (is_late IS NOT TRUE) AS reports,
    count(*) FILTER (is_late) AS late_reports
FROM (
    SELECT
        *,
        CAST(floor(elapsed_ms / 5000) AS BIGINT) * 5000 AS window_start_ms,
        max(elapsed_ms) OVER (ORDER BY message_id) >= window_start_ms + 5000 + 10000 AS is_late
    FROM fcd_reports WHERE elapsed_ms IS NOT NULL
)
GROUP BY ALL
