SELECT plant_id, ts, sensor_pos, count(*) AS copies, count(*) - count(value) AS null_copies,
    first(value ORDER BY reading_id) AS kept_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, sensor_values[sensor_pos] AS value
    FROM raw_readings JOIN sensor_catalog USING (plant_id))
GROUP BY ALL HAVING count(DISTINCT coalesce(value::VARCHAR, 'missing')) > 1
