SELECT
    feed, message_id,
    CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN line IS NULL THEN 'not_utf8'
        WHEN len(fields) < width THEN 'too_few_fields'
        WHEN time_ms IS NULL THEN 'bad_time'
        WHEN zone IS NULL THEN 'bad_position'
        WHEN feed = 'ems' AND co + co2 + hc + nox + pmx IS NULL THEN 'bad_pollutant'
    END AS reason,
    CAST(len(fields) AS INTEGER) AS field_count,
    reason <> 'bad_pollutant' AS dropped
FROM messages WHERE reason IS NOT NULL
