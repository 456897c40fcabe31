WITH counted AS (
    SELECT plant_id, ts::DATE AS inventory_date, count(*) AS stored_rows
    FROM raw_readings WHERE row_status != 'pending' GROUP BY ALL
)
SELECT plant_id, inventory_date, stored_rows, row_total AS inventory_rows, CASE
        WHEN row_total IS NULL THEN 'unlisted'
        WHEN row_total > stored_rows THEN 'inventory_higher'
        ELSE 'inventory_lower'
    END AS finding
FROM counted LEFT JOIN load_control USING (plant_id, inventory_date)
WHERE row_total IS DISTINCT FROM stored_rows
