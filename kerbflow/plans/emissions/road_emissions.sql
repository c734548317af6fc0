SELECT
    CASE WHEN epoch(reported_at - seen_at) <= 10 THEN seen_on END AS road,
    hour_start, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles,
    avg(co) AS avg_co, avg(co2) AS avg_co2, avg(hc) AS avg_hc,
    avg(nox) AS avg_nox, avg(pmx) AS avg_pmx
FROM ems_current
ASOF LEFT JOIN (SELECT vehicle_id AS seen, reported_at AS seen_at, road AS seen_on FROM streets)
    ON vehicle_id = seen AND reported_at >= seen_at
GROUP BY ALL
