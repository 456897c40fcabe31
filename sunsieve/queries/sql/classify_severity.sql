SELECT reading_id, plant_id, count(sensor_values[sensor_pos])::INT AS ghi_values,
    if(ghi_values > 0, 'ghi', 'clock') AS basis,
    if(if(ghi_values > 0, sum(sensor_values[sensor_pos]) > 50 * ghi_values, hour(ts) BETWEEN 6
        AND 17),
        'error', 'alarm') AS severity
FROM raw_readings LEFT JOIN ${resolve_ghi_sensors} USING (plant_id)
WHERE row_status = 'pending' GROUP BY reading_id, plant_id, ts
