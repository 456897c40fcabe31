WITH overrides AS (
    SELECT reading_id, exclusion_id, peak_kw FROM raw_readings JOIN exclusions USING (plant_id)
    WHERE start_ts <= ts
        AND (end_ts > ts OR exclusion_type LIKE 'Modificación%' OR start_ts = end_ts)
    QUALIFY form_ts = max(form_ts) OVER (PARTITION BY reading_id)
)
SELECT reading_id, plant_id, ts, coalesce(o.peak_kw, b.peak_kw) AS peak_kw, exclusion_id
FROM raw_readings JOIN ${base_power} b USING (plant_id) LEFT JOIN overrides o USING (reading_id)
WHERE row_status = 'success'
