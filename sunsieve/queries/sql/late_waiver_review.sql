SELECT violation_id, v.plant_id, ts, column_name,
    arg_min(w.exclusion_id, form_ts) AS exclusion_id, count(*) AS waivers
FROM ${timed_violations} v JOIN ${waivers} w
    ON v.plant_id = w.plant_id AND ts BETWEEN start_ts AND end_ts
    AND sensor_key = regexp_extract(lower(trim(column_name, E' \t\n\x0b\f\r')), '(?s)col_\d+|.*')
GROUP BY violation_id, v.plant_id, ts, column_name
