SELECT plant_id, coalesce(p.plant_name, 'Sin Nombre') AS plant_name,
    coalesce(nullif(p.plant_code, ''), regexp_replace(
        strip_accents(lower(coalesce(p.plant_name, 'Sin Nombre'))), '[^a-z0-9]', '', 'g'))
            AS plant_code,
    coalesce(p.plant_code, '') = '' AS code_derived, coalesce(p.emails, []) AS emails
FROM plants p
