WITH high AS (
    SELECT zone, minute_start, count(nox) AS n, avg(nox) AS mean
    FROM ems_current WHERE zone IS NOT NULL
    GROUP BY ALL HAVING mean - 20 > 1e-9
),
numbered AS (
    SELECT *, epoch(minute_start) / 60 - rank() OVER (PARTITION BY zone ORDER BY minute_start)
        AS run
    FROM high
)
SELECT
    zone, min(minute_start) AS episode_start, max(minute_start) + INTERVAL 1 MINUTE AS episode_end,
    count(*) AS minutes, CAST(sum(n) AS BIGINT) AS readings,
    sum(n * mean) / sum(n) AS avg_nox, max(mean) AS peak_nox
FROM numbered
GROUP BY zone, run HAVING minutes >= 3
