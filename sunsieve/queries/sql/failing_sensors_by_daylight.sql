SELECT plant_id, sensor_pos, column_name,
    count(*) FILTER (NOT is_waived AND severity = 'error') AS errors,
    count(*) FILTER (NOT is_waived AND severity = 'alarm') AS alarms,
    count(*) FILTER (is_waived) AS waived
FROM ${judged_checks} JOIN ${classify_severity} USING (reading_id, plant_id)
WHERE reading_id IN (SELECT reading_id FROM ${first_readings}) GROUP BY ALL
