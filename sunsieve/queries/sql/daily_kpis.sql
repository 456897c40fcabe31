SELECT plant_id,
    count(*) FILTER (severity = 'error') AS errors, count(*) FILTER (severity = 'alarm') AS alarms,
    (SELECT count(*) FROM raw_readings r WHERE r.plant_id = p.plant_id
        AND row_status = 'success' AND processed_at::DATE = '2024-03-20') AS validated,
    (SELECT count(*) FROM load_control l WHERE l.plant_id = p.plant_id
        AND last_updated::DATE = '2024-03-20') AS days_loaded
FROM plants p LEFT JOIN ${todays_violations} USING (plant_id) GROUP BY p.plant_id
