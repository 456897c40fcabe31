-- The first-loaded reading of each plant and time.
FROM raw_readings QUALIFY reading_id = min(reading_id) OVER (PARTITION BY plant_id, ts)
