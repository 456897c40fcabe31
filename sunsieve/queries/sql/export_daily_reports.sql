SELECT plant_id, report, section_name, DATE '2024-03-20' AS report_date, count(*) AS row_total
FROM (
    SELECT plant_id, 'validados' AS report, 'Datos' AS section_name FROM ${validated_report}
    UNION ALL SELECT plant_id, 'errores', 'Datos' FROM ${violation_report}
    UNION ALL SELECT plant_id, 'exclusiones', section_name FROM ${exclusions_report}
    UNION ALL SELECT plant_id, 'dias_faltantes', 'Datos' FROM ${missing_days})
WHERE plant_id IN (
    SELECT plant_id FROM run_log
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY run_id DESC) <= 3 AND files_count > 0)
GROUP BY ALL
