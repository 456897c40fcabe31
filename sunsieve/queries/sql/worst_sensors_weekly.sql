WITH weekly AS (
    SELECT plant_id, date_trunc('week', ts)::DATE AS week_start, column_name,
        count(DISTINCT reading_id) FILTER (severity = 'error') AS error_readings,
        count(DISTINCT reading_id) FILTER (severity = 'alarm') AS alarm_readings
    FROM ${timed_violations} GROUP BY ALL
)
SELECT plant_id, week_start,
    (row_number() OVER (PARTITION BY plant_id, week_start
        ORDER BY error_readings DESC, alarm_readings DESC, column_name))::INT AS place,
    column_name, error_readings, alarm_readings
FROM weekly QUALIFY place <= 3
