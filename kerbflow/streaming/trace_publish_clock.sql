SELECT
    topic, file_id, line_no,
    strftime(clock_time, '%Y-%m-%d %H:%M:%S')
        || regexp_replace(line[instr(line, ';'):], '[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '') AS message
FROM trace_lines
WHERE NOT is_skipped AND len(fields) > 1 AND clock_time IS NOT NULL
