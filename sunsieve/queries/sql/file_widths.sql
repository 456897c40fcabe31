-- The new files, with their header's fields and their plant's sensors.
SELECT f.*, len(h.cells) AS header_fields,
    (SELECT count(*) FROM sensor_catalog c WHERE c.plant_id = f.plant_id) AS sensors
FROM ${discover_new_files} f
LEFT JOIN (SELECT * FROM ${csv_lines} WHERE is_header) h USING (file_id)
