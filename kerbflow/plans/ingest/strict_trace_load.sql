SELECT
    feed, file_id,
    count(*) FILTER (NOT is_skipped) AS checked_lines,
    count(fault) AS bad_lines,
    bad_lines = 0 AS accepted,
    min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
    arg_min(fault, line_no) AS reason,
    if(accepted, checked_lines, 0) AS loaded_rows
FROM (
    SELECT
        *,
        CASE
            WHEN is_skipped THEN NULL
            WHEN len(fields) < width THEN 'too_few_fields'
            WHEN seconds IS NULL THEN 'bad_time'
            WHEN zone IS NULL THEN 'bad_position'
            WHEN feed = 'ems' AND co + co2 + hc + nox + pmx IS NULL THEN 'bad_pollutant'
        END AS fault
    FROM trace_lines
)
GROUP BY feed, file_id
