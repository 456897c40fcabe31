WITH trusted AS (
    SELECT *, sensor_values[sensor_pos] AS value
    FROM ${first_readings} JOIN sensor_catalog USING (plant_id)
    WHERE row_status = 'success' AND reading_id NOT IN (
        SELECT reading_id FROM ${purge_excluded_periods} WHERE outcome = 'TO_DELETE')
)
SELECT plant_id, date_trunc('hour', ts) AS hour_start, sensor_pos, count(*) AS value_count,
    sum(value)::DOUBLE / count(*) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM trusted WHERE value IS NOT NULL GROUP BY ALL
