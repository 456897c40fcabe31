WITH rejected AS (
    SELECT plant_id, count(*) AS files FROM ${file_verdicts} WHERE verdict != 'ACCEPTED'
    GROUP BY ALL
), figures AS (
    SELECT plant_id, coalesce(s.run_status, 'SIN_ACTIVIDAD') AS run_status, errors, alarms,
        validated,
        days_loaded, coverage_pct, coalesce(files, 0) AS file_errors,
        coalesce(list_count(emails), 0)::INT AS recipients
    FROM plants
    JOIN ${latest_run_state} s USING (plant_id)
    JOIN ${daily_kpis} k USING (plant_id)
    JOIN ${annual_coverage} c USING (plant_id)
    LEFT JOIN rejected USING (plant_id)
)
SELECT *, run_status != 'PRESERVADA' AND recipients > 0
        AND errors + alarms + validated + days_loaded + file_errors > 0 AS notify,
    run_status != 'SIN_ACTIVIDAD' AS export_reports
FROM figures
