WITH runs AS (
    SELECT *, row_number() OVER so_far AS run_number,
        max(run_id) FILTER (files_count > 0) OVER so_far AS active_id,
        CASE
            WHEN files_count > 0 THEN 'ACTIVA'
            WHEN lag(files_count) OVER so_far > 0 OR lag(files_count, 2) OVER so_far > 0
                THEN 'PRESERVADA'
            ELSE 'SIN_ACTIVIDAD'
        END AS run_status
    FROM run_log WINDOW so_far AS (PARTITION BY plant_id ORDER BY run_id)
)
SELECT r.run_id, r.plant_id, run_number, run_status, active.run_at AS last_active,
    coalesce(shown.error_count, 0) AS error_count, coalesce(shown.alarm_count, 0) AS alarm_count,
    coalesce(shown.cadence, 'N/A') AS cadence,
    coalesce(shown.excluded_minutes, 0) AS excluded_minutes,
    'Ejecución ' || dayname(r.run_at) AS observation
FROM runs r
LEFT JOIN run_log active ON active.run_id = active_id
LEFT JOIN run_log shown ON shown.run_id = if(run_status = 'SIN_ACTIVIDAD', NULL, active_id)
