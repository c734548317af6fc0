SELECT
    zone, window_start,
    CAST(row_number() OVER (w ORDER BY reports DESC, road) AS INTEGER) AS place,
    road, reports, reports / sum(reports) OVER w AS share
FROM (
    SELECT
        zone, time_bucket(INTERVAL 10 SECOND, clock_time) - to_seconds(age) AS window_start,
        road, count(*) AS reports
    FROM (SELECT *, unnest(range(0, 60, 10)) AS age FROM fcd_reports WHERE clock_time IS NOT NULL)
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY zone, window_start)
QUALIFY place <= 3
