-- Every check that any reading fails.
SELECT reading_id, rule_id, sensor_pos, r.plant_id, b.rule_type,
    sensor_values[sensor_pos] AS sensor_value, ts, row_status, column_name, column_pattern
FROM raw_readings r JOIN ${bind_rules} b USING (plant_id) JOIN validation_rules USING (rule_id)
WHERE CASE
    WHEN sensor_value IS NULL THEN b.rule_type = 'not_null'
    WHEN b.rule_type = 'range' THEN sensor_value < rule_config.min OR sensor_value > rule_config.max
    WHEN b.rule_type = 'enum' THEN list_position(rule_config.allowed_values, sensor_value) IS NULL
END
