WITH added AS (
    SELECT plant_id, ts::DATE AS inventory_date, min(ts) AS low, max(ts) AS high, count(*) AS n
    FROM raw_readings WHERE row_status = 'pending' GROUP BY ALL
)
SELECT plant_id, inventory_date, least(l.first_ts, low) AS first_ts,
    greatest(l.last_ts, high) AS last_ts,
    coalesce(l.row_total, 0) + coalesce(n, 0) AS row_total,
    if(n IS NULL, l.last_updated, TIMESTAMP '2024-03-20 12:00:00') AS last_updated
FROM load_control l FULL JOIN added USING (plant_id, inventory_date)
