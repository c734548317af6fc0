SELECT
    zone,
    clock_time - to_seconds(age) AS window_start,
    window_start + INTERVAL 5 SECOND AS window_end,
    count(*) AS reports,
    avg(co) AS avg_co, avg(co2) AS avg_co2, avg(hc) AS avg_hc,
    avg(nox) AS avg_nox, avg(pmx) AS avg_pmx
FROM (SELECT *, unnest(range(5)) AS age FROM ems_reports WHERE clock_time IS NOT NULL)
GROUP BY ALL
