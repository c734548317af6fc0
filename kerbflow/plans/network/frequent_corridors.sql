WITH entries AS (
    SELECT
        *,
        count(*) FILTER (gap_s IS NULL OR gap_s > 10)
            OVER (PARTITION BY vehicle_id ORDER BY reported_at) AS drive
    FROM street_steps WHERE gap_s IS NULL OR gap_s > 10 OR previous_segment <> segment
),
routes AS (
    SELECT vehicle_id, drive, list(segment ORDER BY reported_at) AS route FROM entries GROUP BY ALL
),
starts AS (SELECT *, unnest(generate_series(1, len(route) - 2)) AS head FROM routes),
spans AS (SELECT *, unnest(generate_series(head + 2, len(route))) AS tail FROM starts),
chains AS (
    SELECT
        route[head:tail] AS chain,
        count(DISTINCT (vehicle_id, drive)) AS drives,
        count(DISTINCT vehicle_id) AS vehicles
    FROM spans GROUP BY chain
    HAVING drives >= 2 AND 1000 * drives >= (SELECT count(*) FROM routes)
),
shortened AS (SELECT unnest([chain[2:], chain[:-2]]) AS chain, drives FROM chains)
SELECT
    array_to_string(chain, ';') AS corridor,
    CAST(len(chain) AS INTEGER) AS segments,
    drives,
    vehicles,
    (SELECT count(*) FROM routes) AS total_drives
FROM chains ANTI JOIN shortened USING (chain, drives)
