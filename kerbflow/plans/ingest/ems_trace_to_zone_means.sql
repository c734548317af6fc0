SELECT
    recording_id, zone,
    time_bucket(INTERVAL 5 SECOND, clock_time) AS window_start,
    window_start + INTERVAL 5 SECOND AS window_end,
    count(*) AS reports,
    avg(co) AS avg_co, avg(co2) AS avg_co2, avg(hc) AS avg_hc,
    avg(nox) AS avg_nox, avg(pmx) AS avg_pmx
FROM trace_lines WHERE feed = 'ems' AND is_record AND clock_time IS NOT NULL
GROUP BY ALL
