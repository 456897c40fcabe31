SELECT reading_id, plant_id, ts, sensor_values FROM ${first_readings}
