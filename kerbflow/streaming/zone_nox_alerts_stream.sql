WITH baselines AS (SELECT zone, avg(nox) AS baseline_nox FROM ems_current GROUP BY zone),
levels AS (
    SELECT
        zone,
        time_bucket(INTERVAL 10 SECOND, arrived_at) - to_seconds(age) AS window_start,
        count(nox) AS readings,
        avg(nox) AS avg_nox
    FROM (SELECT *, unnest([0, 10, 20]) AS age FROM ems_reports)
    GROUP BY ALL
)
SELECT *, avg_nox / baseline_nox AS ratio
FROM levels JOIN baselines USING (zone)
WHERE baseline_nox > 0 AND readings >= 10 AND ratio > 1.25
