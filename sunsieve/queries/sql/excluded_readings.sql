-- The readings that an exclusion in force covers.
SELECT * FROM raw_readings r
WHERE EXISTS (
    SELECT 1 FROM exclusions e
    WHERE e.plant_id = r.plant_id AND flag = 0 AND ts BETWEEN start_ts AND end_ts)
