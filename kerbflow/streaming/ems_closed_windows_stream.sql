-- Late reports are all counted here, as they are when the input is one batch.
SELECT
    zone,
    CAST(floor(elapsed_ms / 5000) AS BIGINT) * 5000 AS window_start_ms,
    window_start_ms + 5000 AS window_end_ms,
    count(*) AS reports,
    avg(co) AS avg_co, avg(co2) AS avg_co2, avg(hc) AS avg_hc,
    avg(nox) AS avg_nox, avg(pmx) AS avg_pmx
FROM ems_reports
WHERE window_end_ms <= (SELECT max(elapsed_ms) - 10000 FROM ems_reports)
GROUP BY ALL
