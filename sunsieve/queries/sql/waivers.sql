-- Each exclusion in force, once for every sensor key among its variables.
SELECT DISTINCT exclusion_id, plant_id, form_ts, start_ts, end_ts,
    regexp_extract(lower(trim(name, E' \t\n\x0b\f\r')), '(?s)col_\d+|.*') AS sensor_key
FROM (SELECT *, unnest(variable_names) AS name FROM exclusions WHERE flag = 0)
WHERE sensor_key != ''
