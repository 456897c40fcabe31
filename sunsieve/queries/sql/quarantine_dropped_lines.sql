WITH times AS (
    SELECT file_id, line_no, ts
    FROM ${line_times} JOIN ${detect_timestamp_formats} USING (file_id, ts_format)
)
SELECT file_id, line_no, r.plant_id, file_path,
    if(ts IS NULL, 'bad_time', 'no_values') AS drop_reason, ts, cells
FROM ${new_csv_rows} r
JOIN ${file_verdicts} v USING (file_id)
JOIN times USING (file_id, line_no)
ANTI JOIN ${clean_file_rows} USING (file_id, line_no)
WHERE verdict = 'ACCEPTED'
