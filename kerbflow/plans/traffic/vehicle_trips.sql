SELECT vehicle_id, trip_no, started_at, ended_at, reports, distance_m, start_zone, end_zone
FROM trips
