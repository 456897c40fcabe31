SELECT rule_id, sensor_pos, plant_id, column_name, rule_type, CASE
        WHEN contains(lower(column_name), lower(column_pattern)) THEN 'substring'
        WHEN regexp_matches(column_pattern, '[*^]')
            AND try(regexp_matches(lower(column_name), lower(column_pattern))) THEN 'regex'
    END AS matched_by
FROM validation_rules JOIN sensor_catalog USING (plant_id)
WHERE is_active AND matched_by IS NOT NULL
