-- The readings that the new files yield.
WITH line_values AS (
    SELECT file_id, line_no, list(value ORDER BY sensor_pos) AS all_values
    FROM ${cell_values} GROUP BY ALL
)
SELECT file_id, line_no, f.plant_id, t.ts, list_resize(all_values, sensors) AS sensor_values
FROM ${line_times} t
JOIN ${detect_timestamp_formats} d USING (file_id, ts_format)
JOIN ${file_widths} f USING (file_id)
JOIN line_values USING (file_id, line_no)
WHERE header_fields > sensors AND t.ts IS NOT NULL AND list_count(all_values[:sensors]) > 0
