WITH free_flow AS (
    SELECT road, list_sort(list(speed))[CAST(ceil(85 * count(*) / 100) AS BIGINT)] AS free_speed
    FROM streets WHERE speed IS NOT NULL GROUP BY road
),
windows AS (
    SELECT
        road, time_bucket(INTERVAL 5 MINUTE, reported_at) AS window_start,
        count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS avg_speed
    FROM streets WHERE speed IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN free_speed > 0 THEN avg_speed / free_speed END AS speed_ratio
FROM windows JOIN free_flow USING (road)
