WITH traffic AS (
    SELECT zone, minute_start, count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS speed
    FROM fcd_current GROUP BY ALL
),
emissions AS (SELECT zone, minute_start, avg(co2) AS co2 FROM ems_current GROUP BY ALL)
SELECT
    zone, count(*) AS minutes,
    CASE WHEN minutes >= 3 AND least(max(co2) - min(co2), max(vehicles) - min(vehicles)) >= 1e-6
        THEN corr(vehicles, co2) END AS volume_corr,
    CASE WHEN minutes >= 3 AND least(max(co2) - min(co2), max(speed) - min(speed)) >= 1e-6
        THEN corr(speed, co2) END AS speed_corr
FROM traffic JOIN emissions USING (zone, minute_start)
WHERE speed IS NOT NULL AND co2 IS NOT NULL
GROUP BY zone
