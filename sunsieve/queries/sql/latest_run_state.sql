SELECT plant_id, run_status, last_active,
    coalesce(h.error_count, 0) AS error_count, coalesce(h.alarm_count, 0) AS alarm_count,
    coalesce(h.cadence, 'N/A') AS cadence, coalesce(h.excluded_minutes, 0) AS excluded_minutes,
    coalesce(run_number, 0) + 1 AS next_run
FROM plants LEFT JOIN (
    FROM ${record_run_history} QUALIFY run_id = max(run_id) OVER (PARTITION BY plant_id)
) h USING (plant_id)
