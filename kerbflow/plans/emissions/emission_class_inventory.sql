SELECT
    report_date, zone, emission_class,
    sum(seconds) AS driven_s,
    sum(coalesce(speed, 0) * seconds) / 1000 AS distance_km,
    sum(coalesce(co, 0) * seconds) / 1000 AS co_g,
    sum(coalesce(co2, 0) * seconds) / 1000 AS co2_g,
    sum(coalesce(hc, 0) * seconds) / 1000 AS hc_g,
    sum(coalesce(nox, 0) * seconds) / 1000 AS nox_g,
    sum(coalesce(pmx, 0) * seconds) / 1000 AS pmx_g,
    CASE WHEN distance_km > 0 THEN co2_g / distance_km END AS co2_g_per_km
FROM ems_spans WHERE zone IS NOT NULL
GROUP BY report_date, zone, emission_class
