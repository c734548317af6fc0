WITH sizes AS (
    SELECT
        feed, file_id,
        count(*) FILTER (line_no <> 1) AS data_lines,
        data_lines - count(DISTINCT line) FILTER (line_no <> 1) AS repeated_lines
    FROM trace_lines GROUP BY feed, file_id
),
steps AS (
    SELECT *, seconds - lag(seconds) OVER (PARTITION BY feed, file_id ORDER BY line_no) AS step
    FROM trace_lines WHERE line_no <> 1 AND seconds IS NOT NULL
)
SELECT
    feed, file_id, data_lines, repeated_lines,
    count(seconds) AS timed_lines,
    count(*) FILTER (fields[2] = '') AS empty_steps,
    min(seconds) AS first_second,
    max(seconds) AS last_second,
    count(*) FILTER (step < 0) AS backward_steps,
    max(step) AS longest_gap_s
FROM sizes LEFT JOIN steps USING (feed, file_id)
GROUP BY ALL
