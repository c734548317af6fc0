WITH steps AS (
    SELECT
        *,
        epoch(reported_at - lag(reported_at) OVER w) AS gap_s,
        gap_s <= 10 AND lag(speed) OVER w < 0.1e0 AS goes_on,
        lag(co2) OVER w * gap_s AS co2_mg,
        lag(nox) OVER w * gap_s AS nox_mg
    FROM ems_current WHERE speed IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY reported_at)
),
numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY vehicle_id ORDER BY reported_at) AS stop
    FROM steps WHERE speed < 0.1e0
)
SELECT
    vehicle_id, min(reported_at) AS stopped_at, epoch(max(reported_at) - stopped_at) AS duration_s,
    count(*) AS reports, arg_min(zone, reported_at) AS zone,
    coalesce(sum(co2_mg) FILTER (goes_on), 0) / 1000 AS co2_g,
    coalesce(sum(nox_mg) FILTER (goes_on), 0) / 1000 AS nox_g
FROM numbered
GROUP BY vehicle_id, stop HAVING duration_s >= 10
