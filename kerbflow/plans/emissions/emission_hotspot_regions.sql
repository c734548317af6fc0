WITH RECURSIVE hot AS (
    SELECT
        report_date, CAST([floor(x / 250), floor(y / 250)] AS INTEGER[]) AS cell,
        count(nox) AS n, avg(nox) AS mean
    FROM ems_current WHERE zone IS NOT NULL
    GROUP BY ALL HAVING mean - 25 > 1e-9
),
reach(report_date, origin, cell) AS (
    SELECT report_date, cell, cell FROM hot
    UNION
    SELECT report_date, origin, hot.cell
    FROM reach JOIN hot USING (report_date)
    WHERE abs(hot.cell[1] - reach.cell[1]) <= 1 AND abs(hot.cell[2] - reach.cell[2]) <= 1
        AND origin < hot.cell
)
SELECT
    report_date, region[1] AS cell_x, region[2] AS cell_y, count(*) AS cells,
    CAST(sum(n) AS BIGINT) AS readings, sum(n * mean) / sum(n) AS avg_nox, max(mean) AS peak_nox
FROM hot
JOIN (SELECT report_date, cell, min(origin) AS region FROM reach GROUP BY ALL)
    USING (report_date, cell)
GROUP BY ALL
