SELECT plant_id, table_name, DATE '2024-03-20' AS archive_date, count(*) AS archived_rows,
    count(*) FILTER (table_name IN ('load_control', 'validation_rules', 'run_log'))
        AS remaining_rows
FROM (
    SELECT plant_id, 'raw_readings' AS table_name FROM raw_readings
    UNION ALL SELECT plant_id, 'violation_log' FROM violation_log
    UNION ALL SELECT plant_id, 'exclusions' FROM exclusions
    UNION ALL SELECT plant_id, 'plant_params' FROM plant_params
    UNION ALL SELECT plant_id, 'load_control' FROM load_control
    UNION ALL SELECT plant_id, 'validation_rules' FROM validation_rules
    UNION ALL SELECT plant_id, 'run_log' FROM run_log)
GROUP BY ALL
