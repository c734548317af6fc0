SELECT
    road AS lane, zone,
    epoch_ms(time_bucket(INTERVAL 5 SECOND, arrived_at)) AS window_start_ms,
    window_start_ms + 5000 AS window_end_ms,
    count(*) AS reports,
    count(DISTINCT nullif(vehicle, '')) AS vehicles,
    median(numbers[7]) AS median_speed,
    list_sort(list(numbers[7]), 'ASC', 'NULLS LAST')[(85 * count(numbers[7]) + 99) // 100]
        AS p85_speed
FROM fcd_reports WHERE elapsed_ms IS NOT NULL
GROUP BY ALL
