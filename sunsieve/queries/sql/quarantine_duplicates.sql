SELECT reading_id, plant_id, ts, sensor_values,
    min(reading_id) OVER (PARTITION BY plant_id, ts) AS kept_id
FROM raw_readings QUALIFY kept_id < reading_id
