WITH entries AS (
    SELECT plant_id, generate_subscripts(items, 1)::INT AS entry_no, unnest(items) AS entry
    FROM (SELECT plant_id, try(json_extract(rules_json, '$[*]')) AS items FROM plants)
), typed AS (
    SELECT plant_id, entry_no, entry ->> 'column_pattern' AS column_pattern,
        entry ->> 'rule_type' AS rule_type,
        try_cast(entry ->> '$.rule_config.min' AS DECIMAL(26, 13)) AS min_value,
        try_cast(entry ->> '$.rule_config.max' AS DECIMAL(26, 13)) AS max_value,
        try_cast(entry ->> '$.rule_config.allowed_values' AS DECIMAL(26, 13)[]) AS allowed_values,
        entry ->> 'error_message' AS error_message,
        coalesce(try_cast(entry ->> 'is_active' AS BOOLEAN), true) AS is_active,
        json_type(entry, '$.column_pattern') = 'VARCHAR'
        AND json_type(entry, '$.error_message') = 'VARCHAR'
        AND rule_type IN ('not_null', 'range', 'enum', 'NOT_POSITIVE_IN_RANGE')
        AND coalesce(json_type(entry, '$.is_active'), 'NULL') IN ('NULL', 'BOOLEAN')
        AND coalesce(json_type(entry, '$.rule_config'), 'NULL') IN ('NULL', 'OBJECT')
        AND ((entry ->> '$.rule_config.min') IS NULL
            OR min_value IS NOT NULL AND json_type(entry, '$.rule_config.min') != 'VARCHAR')
        AND ((entry ->> '$.rule_config.max') IS NULL
            OR max_value IS NOT NULL AND json_type(entry, '$.rule_config.max') != 'VARCHAR')
        AND ((entry ->> '$.rule_config.allowed_values') IS NULL
            OR list_count(allowed_values) = len(allowed_values)
            AND (entry -> '$.rule_config.allowed_values') NOT LIKE '%"%') AS is_valid
    FROM entries
)
SELECT * EXCLUDE (is_valid) FROM typed
QUALIFY bool_and(coalesce(is_valid, false)) OVER (PARTITION BY plant_id)
