SELECT plant_id, row_number() OVER (PARTITION BY plant_id ORDER BY ts, reading_id) AS row_no, ts,
    string_agg(coalesce(replace(sensor_values[sensor_pos]::VARCHAR, '.', ','), ''), ';'
        ORDER BY sensor_pos) AS values_text
FROM raw_readings LEFT JOIN sensor_catalog USING (plant_id)
WHERE row_status = 'success' AND processed_at::DATE = '2024-03-20'
GROUP BY plant_id, ts, reading_id
