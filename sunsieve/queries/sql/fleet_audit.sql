WITH reachable AS (
    SELECT plant_id, coalesce(s.run_status, 'SIN_ACTIVIDAD') AS run_status,
        if(s.run_status = 'PRESERVADA', error_count, error_readings) AS errors,
        if(s.run_status = 'PRESERVADA', alarm_count, alarm_readings) AS alarms, validated,
        if(s.run_status = 'PRESERVADA', s.cadence, if(c.cadence = '0s', '0s (Dupl)', c.cadence))
            AS cadence,
        if(s.run_status = 'PRESERVADA', s.excluded_minutes, w.excluded_minutes) AS excluded_minutes,
        complete_days, gap_days, coverage_pct, band
    FROM ${latest_run_state} s
    JOIN ${affected_reading_counts} a USING (plant_id)
    JOIN ${sampling_cadence} c USING (plant_id)
    JOIN ${excluded_time_week} w USING (plant_id)
    JOIN ${complete_day_coverage} d USING (plant_id)
    WHERE plant_id IN (SELECT plant_id FROM sensor_catalog)
)
SELECT plant_id, run_status, CASE
        WHEN run_status = 'PRESERVADA' THEN 'Preservado'
        WHEN errors > 0 THEN 'Con Errores'
        WHEN alarms > 0 THEN 'Con Alarmas'
        WHEN validated > 0 THEN 'Validado'
        ELSE 'Sin Actividad'
    END AS badge, * EXCLUDE (plant_id, run_status)
FROM reachable
UNION ALL
SELECT plant_id, 'SIN_ACTIVIDAD', 'Sin Actividad', 0, 0, 0, 'Sin Conexión', 0, 0, 0, 0.00, 'green'
FROM plants ANTI JOIN sensor_catalog USING (plant_id)
