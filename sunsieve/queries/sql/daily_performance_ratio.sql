WITH sensors AS (
    SELECT plant_id,
        min(sensor_pos) FILTER (contains(column_name, 'potencia_entregada')) AS power_pos,
        min(sensor_pos) FILTER (contains(column_name, 'plano_inclinado')) AS sun_pos
    FROM sensor_catalog GROUP BY ALL
), usable AS (
    SELECT plant_id, ts, sensor_values[power_pos]::DOUBLE * 1000 AS actual,
        peak_kw::DOUBLE * sensor_values[sun_pos]::DOUBLE / 1000 AS expected
    FROM ${first_readings}
    JOIN ${peak_power_per_reading} USING (reading_id, plant_id, ts)
    JOIN sensors USING (plant_id)
    WHERE peak_kw > 0 AND sensor_values[sun_pos] BETWEEN 0 AND 1500
        AND sensor_values[power_pos] * 1000 BETWEEN 0 AND 2 * peak_kw
        AND reading_id NOT IN (
            SELECT reading_id FROM ${purge_excluded_periods} WHERE outcome = 'TO_DELETE')
), intervals AS (
    SELECT plant_id, ts::DATE AS reading_date,
        (epoch_us(ts) - epoch_us(lag(ts) OVER day)) / 3600e6 AS hours,
        (actual + lag(actual) OVER day) / 2 AS actual_kw,
        (expected + lag(expected) OVER day) / 2 AS expected_kw
    FROM usable WINDOW day AS (PARTITION BY plant_id, ts::DATE ORDER BY ts)
)
SELECT plant_id, reading_date, sum(hours) AS covered_hours, sum(hours * actual_kw) AS energy_kwh,
    sum(hours * expected_kw) AS expected_kwh,
    energy_kwh / nullif(expected_kwh, 0) AS performance_ratio
FROM intervals WHERE hours <= 1 GROUP BY plant_id, reading_date
