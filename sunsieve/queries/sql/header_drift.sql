WITH headers AS (
    SELECT * FROM ${csv_lines} SEMI JOIN ${discover_new_files} USING (file_id)
    WHERE is_header AND plant_id IN (SELECT plant_id FROM sensor_catalog)
), labels AS (
    SELECT file_id, plant_id, generate_subscripts(cells, 1) - 1 AS sensor_pos,
        trim(unnest(cells), E' \t\n\x0b\f\r') AS label
    FROM headers
), compared AS (
    SELECT file_id, sensor_pos, plant_id, e.column_name AS expected_name,
        f.column_name AS found_name
    FROM ${sanitized_labels} f
    FULL JOIN (SELECT file_id, c.* FROM headers JOIN sensor_catalog c USING (plant_id)) e
        USING (file_id, plant_id, sensor_pos)
)
SELECT *, CASE
        WHEN found_name IS NULL THEN 'missing'
        WHEN expected_name IS NULL THEN 'extra'
        WHEN found_name IN (SELECT column_name FROM sensor_catalog c WHERE c.plant_id = d.plant_id)
            THEN 'moved'
        ELSE 'renamed'
    END AS drift
FROM compared d WHERE sensor_pos > 0 AND expected_name IS DISTINCT FROM found_name
