SELECT reading_id, exclusion_id, r.plant_id, ts,
    if(EXISTS (
        SELECT 1 FROM exclusions a
        WHERE a.plant_id = r.plant_id AND r.ts BETWEEN a.start_ts AND a.end_ts
            AND a.exclusion_type ILIKE '%aceptaci%n%'), 'PROTECTED', 'TO_DELETE') AS outcome
FROM raw_readings r JOIN exclusions e ON e.plant_id = r.plant_id AND ts BETWEEN start_ts AND end_ts
WHERE row_status = 'success' AND flag = 0
    AND trim(exclusion_type, ' ') ILIKE 'exclusi%n de periodo marcado'
