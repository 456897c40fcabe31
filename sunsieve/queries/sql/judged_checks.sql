-- Every failed check, and whether a waiver covers it.
SELECT *, EXISTS (
    SELECT 1 FROM ${waivers} w
    WHERE w.plant_id = f.plant_id AND ts BETWEEN start_ts AND end_ts
        AND sensor_key = regexp_extract(lower(trim(column_name, E' \t\n\x0b\f\r')),
            '(?s)col_\d+|.*')
) AS is_waived
FROM ${failed_checks} f
