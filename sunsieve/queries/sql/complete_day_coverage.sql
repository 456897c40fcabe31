SELECT plant_id,
    (count(*) FILTER (inventory_date BETWEEN '2024-01-01' AND '2024-03-19'
        AND first_ts::TIME <= '05:00:00' AND last_ts::TIME >= '19:00:00'))::INT AS complete_days,
    79 AS elapsed_days, 79 - complete_days AS gap_days,
    (complete_days * 100 / 79)::DECIMAL(5, 2) AS coverage_pct,
    CASE WHEN gap_days <= 6 THEN 'green' WHEN gap_days <= 10 THEN 'amber' ELSE 'red' END AS band
FROM plants LEFT JOIN load_control USING (plant_id) GROUP BY plant_id
