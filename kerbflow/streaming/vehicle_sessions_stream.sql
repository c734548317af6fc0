WITH gaps AS (
    SELECT *, epoch(clock_time - lag(clock_time) OVER (PARTITION BY vehicle ORDER BY clock_time))
        AS gap_s
    FROM ems_reports WHERE clock_time IS NOT NULL AND vehicle <> ''
),
numbered AS (
    SELECT *, sum(if(gap_s > 30, 1, 0)) OVER (PARTITION BY vehicle ORDER BY clock_time) AS session
    FROM gaps
)
SELECT
    vehicle, min(clock_time) AS started_at, max(clock_time) AS ended_at,
    count(*) AS reports, avg(co2) AS avg_co2, max(nox) AS max_nox
FROM numbered
GROUP BY vehicle, session
