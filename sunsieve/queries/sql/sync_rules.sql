WITH incoming AS (
    SELECT * EXCLUDE (entry_no) FROM ${parse_rule_files}
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY plant_id, column_pattern, rule_type)
)
SELECT plant_id, column_pattern, rule_type, rule_id AS stored_id, min_value, max_value,
    allowed_values, i.error_message, i.is_active,
    if(rule_id IS NULL, 'inserted', 'updated') AS outcome
FROM incoming i LEFT JOIN validation_rules USING (plant_id, column_pattern, rule_type)
UNION ALL
SELECT plant_id, column_pattern, rule_type, rule_id, rule_config.min, rule_config.max,
    rule_config.allowed_values, error_message, is_active, 'kept'
FROM validation_rules ANTI JOIN incoming USING (plant_id, column_pattern, rule_type)
