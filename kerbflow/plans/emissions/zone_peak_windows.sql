WITH windows AS (
    SELECT
        zone, CAST(window_start AS DATE) AS report_date, pollutant, window_start,
        count(*) AS readings, avg(reading) AS peak_mean
    FROM (
        SELECT zone, pollutant, reading,
            date_trunc('second', reported_at) - to_seconds(unnest(range(60))) AS window_start
        FROM ems_readings WHERE zone IS NOT NULL
    )
    GROUP BY ALL HAVING readings >= 10
)
SELECT * EXCLUDE (highest)
FROM (
    SELECT *, max(peak_mean) OVER (PARTITION BY zone, report_date, pollutant) AS highest
    FROM windows
)
WHERE highest - peak_mean <= 1e-9 * abs(highest)
QUALIFY row_number() OVER (PARTITION BY zone, report_date, pollutant ORDER BY window_start) = 1
