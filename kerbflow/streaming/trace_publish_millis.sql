SELECT
    topic, file_id, line_no,
    CAST(trunc(seconds * 1000) AS BIGINT)
        || regexp_replace(line[instr(line, ';'):], '[\t-\r\x{85}\p{Z}]+$', '') AS message
FROM trace_lines
WHERE NOT is_skipped AND len(fields) > 1 AND seconds IS NOT NULL
