SELECT violation_id, plant_id,
    row_number() OVER (PARTITION BY plant_id ORDER BY ts, violation_id) AS row_no, ts,
    CASE severity WHEN 'error' THEN 'Error' WHEN 'alarm' THEN 'Alarma' ELSE severity END
        AS severity_label,
    coalesce(error_message, 'Error') AS message, column_name, offending_value
FROM ${timed_violations} LEFT JOIN validation_rules USING (plant_id, rule_id)
WHERE created_at::DATE = '2024-03-20'
