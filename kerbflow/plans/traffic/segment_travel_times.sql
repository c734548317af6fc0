SELECT
    segment, window_start, len(times) AS passes, list_avg(times) AS mean_s,
    times[CAST(ceil(50 * len(times) / 100) AS BIGINT)] AS p50_s,
    times[CAST(ceil(95 * len(times) / 100) AS BIGINT)] AS p95_s
FROM (
    SELECT
        segment, time_bucket(INTERVAL 15 MINUTE, first_at) AS window_start,
        list_sort(list(epoch(left_at - first_at))) AS times
    FROM passes WHERE seen_entering AND left_at IS NOT NULL
    GROUP BY ALL
)
