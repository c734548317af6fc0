WITH marked AS (
    SELECT
        *,
        payload IS NOT NULL AND message_id > min(message_id) OVER (PARTITION BY feed, payload)
            AS is_resent,
        CASE WHEN is_report THEN epoch(arrived_at - clock_time) END AS delay
    FROM messages
),
minutes AS (
    SELECT
        feed, date_trunc('minute', arrived_at) AS minute_start,
        count(*) AS messages,
        CAST(sum(coalesce(octet_length(payload), 0)) AS BIGINT) AS payload_bytes,
        count(*) FILTER (NOT is_report) AS unusable,
        count(*) FILTER (is_resent) AS resent,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM marked GROUP BY ALL
)
SELECT
    * EXCLUDE (delays),
    delays[CAST(ceil(50 * len(delays) / 100) AS BIGINT)] AS p50_delay_s,
    delays[CAST(ceil(99 * len(delays) / 100) AS BIGINT)] AS p99_delay_s,
    delays[-1] AS max_delay_s
FROM minutes
