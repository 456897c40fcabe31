SELECT plant_id, ts::DATE AS reading_date, sensor_pos, count(*) AS readings,
    count(sensor_values[sensor_pos]) AS present_values,
    ((present_values * 20000 // readings + 1) // 2 * 0.01)::DECIMAL(5, 2) AS availability_pct,
    min(sensor_values[sensor_pos]) AS min_value, max(sensor_values[sensor_pos]) AS max_value
FROM ${first_readings} JOIN sensor_catalog USING (plant_id)
GROUP BY plant_id, reading_date, sensor_pos
