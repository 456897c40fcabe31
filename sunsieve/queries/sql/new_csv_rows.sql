-- The data lines of the new files.
SELECT file_id, line_no, plant_id, cells
FROM ${csv_lines} SEMI JOIN ${discover_new_files} USING (file_id)
WHERE NOT is_header
