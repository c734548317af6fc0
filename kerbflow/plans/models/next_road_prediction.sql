WITH favourites AS (
    SELECT source, target AS predicted_road, count(*) AS taken
    FROM turns WHERE vehicle_id % 5 <> 0
    GROUP BY source, target
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, target) = 1
)
SELECT
    source AS road,
    count(*) FILTER (vehicle_id % 5 <> 0) AS train_turns,
    count(*) FILTER (vehicle_id % 5 = 0) AS test_turns,
    predicted_road,
    taken / train_turns AS probability,
    count(*) FILTER (vehicle_id % 5 = 0 AND target = predicted_road) AS test_hits
FROM turns LEFT JOIN favourites USING (source)
GROUP BY source, predicted_road, taken
