SELECT
    zone, minute_start, count(*) AS reports,
    avg(co) AS avg_co, avg(co2) AS avg_co2, avg(hc) AS avg_hc,
    avg(nox) AS avg_nox, avg(pmx) AS avg_pmx
FROM ems_current WHERE zone IS NOT NULL
GROUP BY ALL
