SELECT plant_id, count(DISTINCT ts) FILTER (
    created_at BETWEEN '2024-03-20 00:00:00' AND '2024-03-20 12:00:00') AS excluded_minutes
FROM plants LEFT JOIN ${excluded_readings} USING (plant_id) GROUP BY ALL
