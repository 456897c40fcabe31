SELECT plant_id, count(DISTINCT reading_id) FILTER (severity = 'error') AS error_readings,
    count(DISTINCT reading_id) FILTER (severity = 'alarm') AS alarm_readings, validated
FROM ${daily_kpis} LEFT JOIN ${todays_violations} USING (plant_id) GROUP BY ALL
