WITH sensors AS (
    SELECT plant_id, sensor_pos FROM ${resolve_ghi_sensors}
    UNION
    SELECT plant_id, sensor_pos FROM sensor_catalog WHERE contains(column_name, 'plano_inclinado')
), sunlit AS (
    SELECT plant_id, ts, sensor_pos, sensor_values[sensor_pos] AS value
    FROM ${consolidate_archives} JOIN sensors USING (plant_id)
    WHERE value > 50 AND value <= 1500
), weeks AS (
    SELECT plant_id, a.sensor_pos AS pos_a, b.sensor_pos AS pos_b,
        date_trunc('week', ts)::DATE AS week_start, count(*) AS samples,
        median(a.value::DOUBLE / b.value::DOUBLE) AS median_ratio
    FROM sunlit a JOIN sunlit b USING (plant_id, ts)
    WHERE a.sensor_pos < b.sensor_pos
    GROUP BY ALL HAVING samples >= 30
)
SELECT *, median_ratio / first(median_ratio) OVER (
    PARTITION BY plant_id, pos_a, pos_b ORDER BY week_start) AS relative_level
FROM weeks
