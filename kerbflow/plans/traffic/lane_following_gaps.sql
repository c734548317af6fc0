SELECT
    vehicle_id, reported_at, lane,
    lead(vehicle_id) OVER w AS leader_id,
    lead(pos) OVER w - pos AS gap_m,
    CASE WHEN speed >= 0.1e0 THEN gap_m / speed END AS headway_s
FROM streets WHERE pos IS NOT NULL
WINDOW w AS (PARTITION BY lane, reported_at ORDER BY pos, vehicle_id)
QUALIFY leader_id IS NOT NULL
