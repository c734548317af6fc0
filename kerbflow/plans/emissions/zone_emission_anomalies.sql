WITH windows AS (
    SELECT zone, pollutant, time_bucket(INTERVAL 5 SECOND, reported_at) AS window_start,
        avg(reading) AS window_mean
    FROM ems_readings WHERE zone IS NOT NULL
    GROUP BY ALL
),
centred AS (
    SELECT *, median(window_mean) OVER (PARTITION BY zone, pollutant) AS usual FROM windows
)
SELECT
    *,
    median(abs(window_mean - usual)) OVER w AS spread,
    (window_mean - usual) / (1.4826 * spread) AS score
FROM centred
WINDOW w AS (PARTITION BY zone, pollutant)
QUALIFY count(*) OVER w >= 20 AND spread >= 1e-6 AND abs(score) > 3.5
