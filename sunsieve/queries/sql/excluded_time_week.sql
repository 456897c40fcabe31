SELECT plant_id,
    count(DISTINCT ts) FILTER (ts BETWEEN '2024-03-13 12:00:00' AND '2024-03-20 12:00:00')
        AS excluded_minutes,
    ((excluded_minutes * 100 + 30) // 60 * 0.01)::DECIMAL(12, 2) AS excluded_hours,
    ((excluded_minutes * 100 + 720) // 1440 * 0.01)::DECIMAL(12, 2) AS excluded_days
FROM plants LEFT JOIN ${excluded_readings} USING (plant_id) GROUP BY plant_id
