SELECT reading_id, rule_id, sensor_pos, plant_id, rule_type, sensor_value
FROM ${failed_checks} WHERE row_status = 'pending'
