SELECT
    ems.message_id AS ems_message_id, fcd.message_id AS fcd_message_id,
    vehicle, clock_time AS reported_at, ems.zone, fcd.road, fcd.numbers[7] AS speed,
    ems.co2, ems.nox
FROM ems_reports AS ems JOIN fcd_reports AS fcd USING (vehicle, clock_time)
WHERE vehicle <> '' AND abs(epoch(ems.arrived_at - fcd.arrived_at)) <= 30
