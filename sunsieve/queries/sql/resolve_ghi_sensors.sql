SELECT plant_id, sensor_pos, column_name, ghi_pattern IS NOT NULL AS own_pattern
FROM sensor_catalog LEFT JOIN plants USING (plant_id)
WHERE try(regexp_matches(column_name, coalesce(ghi_pattern, 'ghi|horizontal'), 'i'))
