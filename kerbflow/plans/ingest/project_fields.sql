SELECT
    file_id, line_no, seconds, fields[8] AS emission_class, numbers[10] AS fuel, vehicle, road,
    numbers[13] AS noise, numbers[16] AS speed
FROM trace_lines WHERE feed = 'ems' AND line_no <> 1
