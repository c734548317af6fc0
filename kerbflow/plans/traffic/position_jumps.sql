SELECT vehicle_id, reported_at, distance_m, gap_s, previous_zone AS from_zone, zone AS to_zone
FROM located_steps WHERE distance_m > 70 * gap_s
