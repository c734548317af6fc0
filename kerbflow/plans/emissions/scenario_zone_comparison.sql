WITH measured AS (
    SELECT recording_id AS measured_id, zone, pollutant, reading
    FROM (SELECT * FROM trace_lines WHERE feed = 'ems' AND is_record)
    UNPIVOT INCLUDE NULLS (reading FOR pollutant IN (co, co2, hc, nox, pmx))
)
SELECT
    recording_id, zone, pollutant, scenario, baseline_id,
    count(reading) FILTER (measured_id = recording_id) AS readings,
    count(reading) FILTER (measured_id = baseline_id) AS baseline_readings,
    avg(reading) FILTER (measured_id = recording_id) AS scenario_mean,
    avg(reading) FILTER (measured_id = baseline_id) AS baseline_mean,
    CASE WHEN abs(baseline_mean) >= 1e-9 THEN scenario_mean / baseline_mean END AS ratio
FROM recordings JOIN measured ON measured_id IN (recording_id, baseline_id)
WHERE baseline_id IS NOT NULL
GROUP BY recording_id, zone, pollutant, scenario, baseline_id
