SELECT
    feed, zone, count(*) AS reports,
    count(*) FILTER (x < -74.273621e0 OR x >= 25447.74e0 OR y < -1.68e0 OR y >= 36412.67e0)
        AS outside_reports,
    min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM messages WHERE is_report
GROUP BY ALL
