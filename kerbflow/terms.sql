-- Definitions that the queries' SQL shares, in DuckDB's dialect. Lists count from 1, so field 0
-- of a line is fields[1]; numbers holds the same fields as doubles, null where they are not usable.
-- Timestamps are zone-less and in UTC.
WITH feeds(feed, topic, width) AS (
    VALUES ('ems', 'emsTopic', 20), ('fcd', 'fcdTopic', 10)
),
raw_lines AS NOT MATERIALIZED (
    SELECT 'messages' AS form, 'ems' AS feed, *, TRY(decode(payload)) AS line FROM ems_messages
    UNION ALL BY NAME
    SELECT 'messages' AS form, 'fcd' AS feed, *, TRY(decode(payload)) AS line FROM fcd_messages
    UNION ALL BY NAME
    SELECT 'trace' AS form, 'ems' AS feed, * FROM ems_trace
    UNION ALL BY NAME
    SELECT 'trace' AS form, 'fcd' AS feed, * FROM fcd_trace
),
split_lines AS NOT MATERIALIZED (
    SELECT
        *,
        string_split(line, ';') AS fields,
        [
            CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND abs(TRY_CAST(field AS DOUBLE)) < 1e9 THEN TRY_CAST(field AS DOUBLE) END
            FOR field IN [trim(part, E' \t\n\f\r' || chr(11)) FOR part IN string_split(line, ';')]
        ] AS numbers
    FROM raw_lines
),
typed_lines AS NOT MATERIALIZED (
    SELECT
        *,
        numbers[width - 1] AS x,
        numbers[width] AS y,
        CAST(4 * trunc((y + 1.68e0) / 9103.5875e0)
            + trunc((x + 74.273621e0) / 6380.5034052500005e0) AS INTEGER) AS zone,
        numbers[2] AS co, numbers[3] AS co2, numbers[4] AS hc, numbers[5] AS nox, numbers[6] AS pmx,
        fields[if(feed = 'ems', 11, 3)] AS vehicle,
        string_split(fields[if(feed = 'ems', 12, 4)], '#')[1] AS road
    FROM split_lines JOIN feeds USING (feed)
),
messages AS NOT MATERIALIZED (
    SELECT
        * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
        CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND fields[1] BETWEEN '1970' AND '3' THEN TRY_CAST(fields[1] AS TIMESTAMP)
        END AS clock_time,
        CASE WHEN regexp_full_match(fields[1], '-?\d{1,12}') THEN TRY_CAST(fields[1] AS BIGINT)
        END AS elapsed_ms,
        coalesce(epoch_ms(clock_time), elapsed_ms) AS time_ms,
        time_ms IS NOT NULL AND zone IS NOT NULL AS is_report
    FROM typed_lines WHERE form = 'messages'
),
ems_reports AS (SELECT * FROM messages WHERE feed = 'ems' AND is_report),
fcd_reports AS (SELECT * FROM messages WHERE feed = 'fcd' AND is_report),
trace_lines AS NOT MATERIALIZED (
    SELECT
        *,
        numbers[1] AS seconds,
        line_no = 1 OR (feed = 'fcd' AND fields[2] IS NOT DISTINCT FROM '') AS is_skipped,
        NOT is_skipped AND seconds IS NOT NULL AND zone IS NOT NULL AS is_record,
        make_timestamp(epoch_us(started_at) + CAST(seconds * 1e6 AS BIGINT)) AS clock_time
    FROM typed_lines LEFT JOIN recordings USING (recording_id) WHERE form = 'trace'
),
latest_records AS NOT MATERIALIZED (
    SELECT * REPLACE (
        make_timestamp(epoch_us(reported_at)) AS reported_at,
        make_timestamp(epoch_us(arrived_at)) AS arrived_at
    )
    FROM (
        SELECT 'ems' AS feed, * FROM ems_history
        UNION ALL BY NAME
        SELECT 'fcd' AS feed, * FROM fcd_history
    ) AS history
    WHERE vehicle_id IS NOT NULL AND history.reported_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, vehicle_id, history.reported_at ORDER BY report_id DESC
    ) = 1
),
current_records AS NOT MATERIALIZED (
    SELECT
        *,
        CAST(reported_at AS DATE) AS report_date,
        date_trunc('minute', reported_at) AS minute_start,
        date_trunc('hour', reported_at) AS hour_start,
        CAST(4 * trunc((y + 1.68e0) / 9103.5875e0)
            + trunc((x + 74.273621e0) / 6380.5034052500005e0) AS INTEGER) AS zone,
        string_split(lane, '#')[1] AS road,
        regexp_replace(lane, '_[0-9]+$', '') AS segment
    FROM (
        SELECT
            feed, vehicle_id, reported_at, emission_class, vehicle_type, lane,
            -- Parquet's statistics ignore NaN, so a comparison alone may be optimised away.
            CASE WHEN isfinite(COLUMNS('^(co|co2|hc|nox|pmx|speed|pos|angle|x|y)$'))
                AND abs(COLUMNS('^(co|co2|hc|nox|pmx|speed|pos|angle|x|y)$')) < 1e9
                THEN COLUMNS('^(co|co2|hc|nox|pmx|speed|pos|angle|x|y)$') END AS '\1'
        FROM latest_records
    )
),
ems_current AS (SELECT * FROM current_records WHERE feed = 'ems'),
fcd_current AS (SELECT * FROM current_records WHERE feed = 'fcd'),
ems_readings AS (
    SELECT * FROM ems_current UNPIVOT (reading FOR pollutant IN (co, co2, hc, nox, pmx))
),
-- Each emission record with the seconds that it lasts.
ems_spans AS (
    SELECT
        *,
        epoch(lead(reported_at) OVER (PARTITION BY vehicle_id ORDER BY reported_at) - reported_at)
            AS next_s,
        if(next_s <= 10, next_s, 0) AS seconds
    FROM ems_current
),
-- Each located position record with the step from its vehicle's previous one.
located_steps AS (
    SELECT
        *,
        epoch(reported_at - lag(reported_at) OVER w) AS gap_s,
        sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) AS distance_m,
        lag(zone) OVER w AS previous_zone
    FROM fcd_current WHERE zone IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY reported_at)
),
trips AS (
    SELECT
        vehicle_id,
        CAST(trip_no AS INTEGER) AS trip_no,
        min(reported_at) AS started_at,
        max(reported_at) AS ended_at,
        count(*) AS reports,
        sum(if(gap_s <= 60 AND distance_m <= 70 * gap_s, distance_m, 0)) AS distance_m,
        arg_min(zone, reported_at) AS start_zone,
        arg_max(zone, reported_at) AS end_zone
    FROM (
        SELECT *, sum(if(gap_s <= 60, 0, 1)) OVER (PARTITION BY vehicle_id ORDER BY reported_at)
            AS trip_no
        FROM located_steps
    )
    GROUP BY ALL
),
streets AS (SELECT * FROM fcd_current WHERE road <> '' AND NOT starts_with(road, ':')),
-- Each record on a street with the step from its vehicle's previous one.
street_steps AS (
    SELECT
        *,
        epoch(reported_at - lag(reported_at) OVER w) AS gap_s,
        lag(road) OVER w AS previous_road,
        lag(segment) OVER w AS previous_segment
    FROM streets
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY reported_at)
),
turns AS (
    SELECT vehicle_id, previous_road AS source, road AS target
    FROM street_steps WHERE gap_s <= 10 AND previous_road <> road
),
-- Each unbroken run on a segment, and the vehicle's next run if that follows within 10 s.
passes AS (
    SELECT
        segment,
        first_at,
        epoch(first_at - lag(last_at) OVER w) <= 10 AS seen_entering,
        CASE WHEN epoch(lead(first_at) OVER w - last_at) <= 10 THEN lead(first_at) OVER w
        END AS left_at,
        lead(segment) OVER w AS left_for
    FROM (
        SELECT vehicle_id, run, segment, min(reported_at) AS first_at, max(reported_at) AS last_at
        FROM (
            SELECT *, sum(if(gap_s <= 10 AND previous_segment = segment, 0, 1))
                OVER (PARTITION BY vehicle_id ORDER BY reported_at) AS run
            FROM street_steps
        )
        GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY first_at)
)
