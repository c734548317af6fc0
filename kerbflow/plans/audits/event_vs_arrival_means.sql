WITH windowed AS (
    SELECT
        zone, co2,
        time_bucket(INTERVAL 5 SECOND, clock_time) AS event,
        time_bucket(INTERVAL 5 SECOND, arrived_at) AS arrival
    FROM ems_reports WHERE clock_time IS NOT NULL
),
by_event AS (
    SELECT zone, event AS window_start, count(*) AS n, avg(co2) AS mean,
        count(*) FILTER (event = arrival) AS shared
    FROM windowed GROUP BY ALL
),
by_arrival AS (
    SELECT zone, arrival AS window_start, count(*) AS n, avg(co2) AS mean FROM windowed GROUP BY ALL
)
SELECT
    zone, window_start,
    coalesce(by_event.n, 0) AS event_reports,
    coalesce(by_arrival.n, 0) AS arrival_reports,
    coalesce(shared, 0) AS shared_reports,
    by_event.mean AS event_avg_co2,
    by_arrival.mean AS arrival_avg_co2
FROM by_event FULL JOIN by_arrival USING (zone, window_start)
