WITH cells AS (
    SELECT plant_id, sensor_pos, ts, sensor_values[sensor_pos] AS value,
        row_number() OVER (PARTITION BY plant_id, sensor_pos ORDER BY ts)
            - row_number() OVER (PARTITION BY plant_id, sensor_pos, value ORDER BY ts) AS run
    FROM ${first_readings} r
    JOIN (SELECT DISTINCT plant_id, sensor_pos FROM ${bind_rules} WHERE rule_type = 'range') s
        USING (plant_id)
)
SELECT plant_id, sensor_pos, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
    value AS stuck_value
FROM cells WHERE value != 0 GROUP BY plant_id, sensor_pos, value, run HAVING count(*) >= 10
