SELECT exclusion_id, sensor_key, w.plant_id, start_ts, end_ts, count(sensor_pos) AS matched_sensors
FROM ${waivers} w LEFT JOIN sensor_catalog c
    ON c.plant_id = w.plant_id
    AND sensor_key = regexp_extract(lower(trim(column_name, E' \t\n\x0b\f\r')), '(?s)col_\d+|.*')
GROUP BY ALL
