WITH covered AS (
    SELECT b.plant_id, sensor_pos FROM ${bind_rules} b JOIN validation_rules USING (rule_id)
    WHERE b.rule_type IN ('not_null', 'enum')
        OR b.rule_type = 'range' AND coalesce(rule_config.min, rule_config.max) IS NOT NULL
)
SELECT plant_id, sensor_pos, column_name, count(sensor_values[sensor_pos]) AS accepted_values,
    min(sensor_values[sensor_pos]) AS min_value, max(sensor_values[sensor_pos]) AS max_value
FROM sensor_catalog ANTI JOIN covered USING (plant_id, sensor_pos)
LEFT JOIN (FROM raw_readings WHERE row_status = 'success') USING (plant_id)
GROUP BY ALL
