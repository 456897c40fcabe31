SELECT violation_id, plant_id,
    row_number() OVER (PARTITION BY plant_id ORDER BY ts DESC, violation_id) AS row_no,
    ts, severity, column_name, left(offending_value, 30) AS value_preview
FROM ${timed_violations} WHERE severity != 'alarm'
