WITH numbered AS (
    SELECT *, sum(if(gap_s <= 60 AND previous_zone = zone, 0, 1))
        OVER (PARTITION BY vehicle_id ORDER BY reported_at) AS visit
    FROM located_steps
),
visits AS (
    SELECT
        vehicle_id, min(reported_at) AS entered_at, zone, max(reported_at) AS last_seen_at,
        count(*) AS reports
    FROM numbered GROUP BY vehicle_id, visit, zone
)
SELECT
    *,
    CASE WHEN epoch(entered_at - lag(last_seen_at) OVER w) <= 60 THEN lag(zone) OVER w END
        AS from_zone,
    CASE WHEN epoch(lead(entered_at) OVER w - last_seen_at) <= 60 THEN lead(zone) OVER w END
        AS to_zone,
    epoch(if(to_zone IS NULL, last_seen_at, lead(entered_at) OVER w) - entered_at) AS dwell_s
FROM visits
WINDOW w AS (PARTITION BY vehicle_id ORDER BY entered_at)
