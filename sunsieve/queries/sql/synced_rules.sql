-- The result of a rule sync in the shape of the rules table, with ids that only tell rules apart.
SELECT row_number() OVER (ORDER BY plant_id, column_pattern, rule_type) AS rule_id,
    plant_id, column_pattern, rule_type,
    {'min': min_value, 'max': max_value, 'allowed_values': allowed_values} AS rule_config,
    error_message, is_active
FROM ${sync_rules}
