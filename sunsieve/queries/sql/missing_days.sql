SELECT plant_id, unnest(generate_series(since, DATE '2024-03-20', INTERVAL 1 DAY))::DATE
    AS missing_date
FROM (SELECT plant_id, min(inventory_date) AS since FROM load_control GROUP BY ALL)
EXCEPT
SELECT plant_id, inventory_date FROM load_control
