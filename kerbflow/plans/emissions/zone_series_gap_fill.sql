WITH windows AS (
    SELECT zone, time_bucket(INTERVAL 5 SECOND, reported_at) AS window_start,
        count(*) AS n, avg(co2) AS mean
    FROM ems_current WHERE zone IS NOT NULL AND co2 IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT DISTINCT zone, window_start + to_seconds(unnest(range(0, 60, 5))) AS window_start
    FROM windows
)
SELECT
    zone, window_start, coalesce(n, 0) AS readings,
    last_value(mean IGNORE NULLS) OVER w AS avg_co2,
    CAST(epoch(window_start - max(windows.window_start) OVER w) AS INTEGER) AS age_s,
    sum(n * mean) OVER w / sum(n) OVER w AS trend_co2
FROM series LEFT JOIN windows USING (zone, window_start)
WINDOW w AS (PARTITION BY zone ORDER BY window_start RANGE INTERVAL 55 SECOND PRECEDING)
