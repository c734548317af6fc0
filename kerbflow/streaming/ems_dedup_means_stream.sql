SELECT
    zone,
    time_bucket(INTERVAL 5 SECOND, clock_time) AS window_start,
    count(*) AS reports,
    avg(co) AS avg_co, avg(co2) AS avg_co2, avg(hc) AS avg_hc,
    avg(nox) AS avg_nox, avg(pmx) AS avg_pmx
FROM (SELECT DISTINCT ON (payload) * FROM ems_reports WHERE clock_time IS NOT NULL)
GROUP BY ALL
