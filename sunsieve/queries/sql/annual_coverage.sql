SELECT plant_id,
    (count(*) FILTER (inventory_date BETWEEN '2024-01-01' AND '2024-03-19'))::INT AS loaded_days,
    79 AS target_days, (loaded_days * 100 / 79)::DECIMAL(5, 2) AS coverage_pct
FROM plants LEFT JOIN load_control USING (plant_id) GROUP BY plant_id
