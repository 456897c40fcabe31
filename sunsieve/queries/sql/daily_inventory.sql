SELECT plant_id, ts::DATE AS inventory_date, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS row_total
FROM raw_readings GROUP BY ALL
