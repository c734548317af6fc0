SELECT
    road AS lane, zone,
    clock_time - to_seconds(age) AS window_start,
    window_start + INTERVAL 5 SECOND AS window_end,
    count(*) AS reports
FROM (SELECT *, unnest(range(5)) AS age FROM fcd_reports WHERE clock_time IS NOT NULL)
GROUP BY ALL
ORDER BY reports DESC
