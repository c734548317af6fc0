SELECT
    grid_id,
    CAST(trunc((y - min_y) / ((max_y - min_y) / y_zones)) * x_zones
        + trunc((x - min_x) / ((max_x - min_x) / x_zones)) AS BIGINT) AS zone,
    minute_start, count(*) AS reports,
    avg(co) AS avg_co, avg(co2) AS avg_co2, avg(hc) AS avg_hc,
    avg(nox) AS avg_nox, avg(pmx) AS avg_pmx
FROM (
    SELECT * EXCLUDE (zone), unnest((
        SELECT list(zone_grids) FROM zone_grids
        WHERE -1e9 < min_x AND min_x < max_x AND max_x < 1e9 AND x_zones >= 1
            AND -1e9 < min_y AND min_y < max_y AND max_y < 1e9 AND y_zones >= 1
    ), recursive := true)
    FROM ems_current WHERE zone IS NOT NULL
)
GROUP BY ALL
