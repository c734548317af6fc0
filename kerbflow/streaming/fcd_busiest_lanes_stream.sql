SELECT
    *,
    rank() OVER (ORDER BY reports DESC) AS busy_rank,
    format('{};{};{};{};{};', zone, window_start, window_end, lane, reports) AS message,
    format(
        'Zone: {}, Window Start: {}, Window End: {}, Lane: {}, Count: {}',
        zone, window_start, window_end, lane, reports
    ) AS console_line
FROM (
    SELECT
        road AS lane, zone,
        strftime(clock_time - to_seconds(age), '%Y-%m-%d %H:%M:%S') AS window_start,
        strftime(clock_time + to_seconds(5 - age), '%Y-%m-%d %H:%M:%S') AS window_end,
        count(*) AS reports
    FROM (SELECT *, unnest(range(5)) AS age FROM fcd_reports WHERE clock_time IS NOT NULL)
    GROUP BY ALL
)
