WITH placed AS (
    SELECT
        vehicle_id, speed,
        (x + 74.273621e0) / (25447.74e0 + 74.273621e0) AS across,
        (y + 1.68e0) / (36412.67e0 + 1.68e0) AS up
    FROM fcd_current WHERE floor(across) = 0 AND floor(up) = 0
),
cells AS (
    SELECT
        CAST(depth AS INTEGER) AS depth,
        CAST(floor(across * 2 ** depth) AS INTEGER) AS cell_x,
        CAST(floor(up * 2 ** depth) AS INTEGER) AS cell_y,
        count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS avg_speed
    FROM (SELECT *, unnest(range(13)) AS depth FROM placed)
    GROUP BY ALL
),
crowded AS (
    SELECT depth, cell_x, cell_y FROM cells
    WHERE depth < 12 AND reports > (SELECT count(*) / 100 FROM placed)
)
SELECT * FROM cells ANTI JOIN crowded USING (depth, cell_x, cell_y)
WHERE depth = 0 OR (depth - 1, cell_x // 2, cell_y // 2) IN (SELECT * FROM crowded)
