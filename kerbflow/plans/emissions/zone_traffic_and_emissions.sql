WITH windowed AS (
    SELECT *, clock_time - to_seconds(unnest(range(5))) AS window_start
    FROM messages WHERE is_report AND clock_time IS NOT NULL
),
emissions AS (
    SELECT
        zone, window_start, count(*) AS n,
        avg(co) AS avg_co, avg(co2) AS avg_co2, avg(hc) AS avg_hc,
        avg(nox) AS avg_nox, avg(pmx) AS avg_pmx
    FROM windowed WHERE feed = 'ems' GROUP BY ALL
),
traffic AS (
    SELECT
        zone, window_start, CAST(sum(reports) AS BIGINT) AS n, count(*) AS roads,
        first(road ORDER BY reports DESC, road) AS busiest_road
    FROM (
        SELECT zone, window_start, road, count(*) AS reports
        FROM windowed WHERE feed = 'fcd' GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    zone, window_start,
    coalesce(emissions.n, 0) AS ems_reports, coalesce(traffic.n, 0) AS fcd_reports,
    avg_co, avg_co2, avg_hc, avg_nox, avg_pmx, coalesce(roads, 0) AS roads, busiest_road
FROM emissions FULL JOIN traffic USING (zone, window_start)
