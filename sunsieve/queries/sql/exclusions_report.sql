WITH sections(exclusion_type, section_name) AS (VALUES
    ('Exclusión de periodo marcado', 'Periodo_Marcado'),
    ('Aceptación de una variable fuera de rango', 'Variable_Fuera_Rango'),
    ('Modificación de la potencia pico', 'Modificacion_Potencia'))
SELECT exclusion_id, plant_id, section_name,
    row_number() OVER (PARTITION BY plant_id, section_name ORDER BY form_ts DESC) AS row_no,
    form_ts, start_ts, end_ts, reason, remark,
    if(section_name = 'Modificacion_Potencia', e.peak_kw, NULL) AS peak_kw,
    if(section_name = 'Variable_Fuera_Rango', e.variable_names, NULL) AS variable_names
FROM exclusions e JOIN sections USING (exclusion_type)
