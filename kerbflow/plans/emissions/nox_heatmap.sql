SELECT
    report_date,
    CAST(floor(x / 100) + dx AS INTEGER) AS cell_x,
    CAST(floor(y / 100) + dy AS INTEGER) AS cell_y,
    count(*) FILTER (dx = 0 AND dy = 0) AS readings,
    CAST(sum((3 - abs(dx)) * (3 - abs(dy))) AS BIGINT) AS weight,
    sum((3 - abs(dx)) * (3 - abs(dy)) * nox) / weight AS smooth_nox
FROM (
    SELECT *, unnest(range(-2, 3)) AS dy
    FROM (SELECT *, unnest(range(-2, 3)) AS dx FROM ems_current)
)
WHERE zone IS NOT NULL AND nox IS NOT NULL
GROUP BY report_date, cell_x, cell_y
