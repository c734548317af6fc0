SELECT *, trips / sum(trips) OVER (PARTITION BY hour_start, origin_zone) AS origin_share
FROM (
    SELECT
        date_trunc('hour', started_at) AS hour_start,
        start_zone AS origin_zone, end_zone AS destination_zone,
        count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles,
        median(epoch(ended_at - started_at)) AS median_duration_s
    FROM trips WHERE reports > 1
    GROUP BY ALL
)
