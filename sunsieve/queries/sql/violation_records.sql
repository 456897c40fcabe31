SELECT reading_id, rule_id, sensor_pos, plant_id, ts, column_name,
    sensor_value::VARCHAR AS offending_value, severity
FROM ${judged_checks} JOIN ${classify_severity} USING (reading_id, plant_id) WHERE NOT is_waived
