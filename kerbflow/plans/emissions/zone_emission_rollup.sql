SELECT
    CASE grouping(zone, report_date, report_hour)
        WHEN 0 THEN 'zone_hour' WHEN 1 THEN 'zone_day' WHEN 3 THEN 'zone' WHEN 5 THEN 'day'
        ELSE 'all'
    END AS grain,
    zone, report_date, report_hour, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles,
    avg(co) AS avg_co, avg(co2) AS avg_co2, avg(hc) AS avg_hc,
    avg(nox) AS avg_nox, avg(pmx) AS avg_pmx
FROM (SELECT *, CAST(hour(reported_at) AS INTEGER) AS report_hour FROM ems_current)
WHERE zone IS NOT NULL
GROUP BY GROUPING SETS (
    (zone, report_date, report_hour), (zone, report_date), (zone), (report_date), ()
)
HAVING count(*) > 0
