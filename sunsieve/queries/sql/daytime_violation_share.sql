WITH counts AS (
    SELECT plant_id, severity, column_name, count(*) AS violations FROM ${timed_violations}
    WHERE created_at::DATE = '2024-03-20' AND ts::TIME BETWEEN '06:00:00' AND '18:59:59'
    GROUP BY ALL HAVING count(*) > 1
)
SELECT plant_id, severity, column_name,
    coalesce(try_cast(regexp_extract(column_name, 'col_(\d+)_', 1) AS BIGINT), -1) AS sensor_no,
    violations,
    ((violations * 2000 // (sum(violations) OVER chart)::BIGINT + 1) // 2 * 0.1)::DECIMAL(4, 1)
        AS share_pct
FROM counts WINDOW chart AS (PARTITION BY plant_id, severity) QUALIFY count(*) OVER chart > 1
