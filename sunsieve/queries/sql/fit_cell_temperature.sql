WITH positions AS (
    SELECT plant_id, min(sensor_pos) FILTER (contains(column_name, 'temp_de_celula')) AS cell,
        min(sensor_pos) FILTER (contains(column_name, 'temp_del_aire')) AS air,
        min(sensor_pos) FILTER (contains(column_name, 'plano_inclinado')) AS sun
    FROM sensor_catalog GROUP BY ALL
), points AS (
    SELECT plant_id, sensor_values[sun]::DOUBLE AS x,
        (sensor_values[cell] - sensor_values[air])::DOUBLE AS y
    FROM raw_readings JOIN positions USING (plant_id)
    WHERE row_status = 'success' AND sensor_values[sun] BETWEEN 50 AND 1300
        AND sensor_values[cell] BETWEEN -30 AND 130 AND sensor_values[air] BETWEEN -30 AND 130
), lines AS (
    SELECT plant_id, count(*) AS samples, regr_intercept(y, x) AS intercept,
        regr_slope(y, x) AS slope
    FROM points GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT x) > 1
)
SELECT plant_id, samples, intercept, slope, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM lines JOIN points USING (plant_id) GROUP BY ALL
