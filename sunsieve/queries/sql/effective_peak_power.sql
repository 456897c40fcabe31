WITH overrides AS (
    FROM exclusions
    WHERE start_ts <= '2024-03-20 12:00:00'
        AND (end_ts > '2024-03-20 12:00:00' OR exclusion_type LIKE 'Modificación%'
            OR start_ts = end_ts)
    QUALIFY form_ts = max(form_ts) OVER (PARTITION BY plant_id)
)
SELECT plant_id, coalesce(o.peak_kw, b.peak_kw) AS peak_kw,
    coalesce(form_ts, created_at) AS modified_at,
    if(exclusion_id IS NULL, 'PARAMETRO_BASE', 'EXCLUSION/MODIFICACION (' || exclusion_type || ')')
        AS origin,
    exclusion_id
FROM ${base_power} b LEFT JOIN overrides o USING (plant_id)
