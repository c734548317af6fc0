SELECT
    vehicle_id, row_number() OVER w AS place, nox_mg, driven_s,
    CASE WHEN sum(nox_mg) OVER () > 0 THEN sum(nox_mg) OVER w / sum(nox_mg) OVER () END
        AS cumulative_share
FROM (
    SELECT vehicle_id, round(sum(coalesce(nox, 0) * seconds), 3) AS nox_mg, sum(seconds) AS driven_s
    FROM ems_spans GROUP BY vehicle_id
)
WINDOW w AS (ORDER BY nox_mg DESC, vehicle_id)
QUALIFY place <= ceil(count(*) OVER () / 20)
