SELECT
    lane, zone, window_start_ms, window_start_ms + 5000 AS window_end_ms, reports,
    format(
        E'|Zone: {};\tWindowStart:{};\tWindowEnd: {};\tLane: {};\tCount: {}|',
        zone, window_start_ms, window_end_ms, lane, reports
    ) AS message
FROM (
    SELECT
        string_split(fields[2], '#')[1] AS lane, zone,
        epoch_ms(time_bucket(INTERVAL 5 SECOND, arrived_at)) AS window_start_ms,
        count(*) AS reports
    FROM fcd_reports WHERE elapsed_ms IS NOT NULL
    GROUP BY ALL
)
