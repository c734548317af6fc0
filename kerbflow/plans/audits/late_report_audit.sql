SELECT
    feed, message_id, if(clock_time IS NULL, 'millis', 'clock') AS encoding, time_ms,
    max(time_ms) OVER (PARTITION BY feed, clock_time IS NULL ORDER BY message_id) - time_ms
        AS behind_ms
FROM messages WHERE is_report
QUALIFY behind_ms > 10000
