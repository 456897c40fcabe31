WITH clean AS (SELECT file_id, count(*) AS clean_rows FROM ${clean_file_rows} GROUP BY ALL)
SELECT file_id, f.plant_id, file_path,
    CASE
        WHEN sensors = 0 THEN 'ERROR_BD'
        WHEN header_fields IS NULL THEN 'ERROR_LECTURA'
        WHEN header_fields <= sensors THEN 'ERROR_COLUMNAS'
        WHEN parsed_lines = 0 THEN 'ERROR_PARSE_FECHAS'
        ELSE 'ACCEPTED'
    END AS verdict,
    coalesce(parsed_lines + failed_lines, 0) AS data_lines, coalesce(clean_rows, 0) AS clean_rows
FROM ${file_widths} f
LEFT JOIN ${detect_timestamp_formats} d USING (file_id)
LEFT JOIN clean USING (file_id)
