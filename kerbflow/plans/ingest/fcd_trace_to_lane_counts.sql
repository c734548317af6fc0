SELECT
    recording_id, road AS lane, zone,
    time_bucket(INTERVAL 5 SECOND, clock_time) AS window_start,
    window_start + INTERVAL 5 SECOND AS window_end,
    count(*) AS reports
FROM trace_lines WHERE feed = 'fcd' AND is_record AND clock_time IS NOT NULL
GROUP BY ALL
