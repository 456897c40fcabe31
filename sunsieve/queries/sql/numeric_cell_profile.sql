SELECT file_id, sensor_pos, plant_id,
    count(*) FILTER (cell = '') AS blank_cells,
    count(*) FILTER (is_number) AS number_cells,
    count(*) FILTER (cell != '' AND NOT is_number) AS junk_cells,
    count(*) FILTER (clipped) AS clipped_cells,
    min(value) AS min_value, max(value) AS max_value
FROM ${cell_values} GROUP BY ALL
