WITH sourced AS (
    SELECT plant_id, ts, archive_date, archived_id AS source_id, sensor_values, true AS validated
    FROM archived_readings
    UNION ALL
    SELECT plant_id, ts, NULL, reading_id, sensor_values, row_status = 'success' FROM raw_readings
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY plant_id, ts) - 1 AS later_copies FROM sourced
    QUALIFY row_number() OVER (
        PARTITION BY plant_id, ts ORDER BY archive_date NULLS LAST, source_id) = 1
), purged AS (
    SELECT f.plant_id, ts
    FROM firsts f JOIN exclusions e ON e.plant_id = f.plant_id AND ts BETWEEN start_ts AND end_ts
    GROUP BY ALL
    HAVING bool_or(flag = 0 AND trim(exclusion_type, ' ') ILIKE 'exclusi%n de periodo marcado')
        AND NOT bool_or(exclusion_type ILIKE '%aceptaci%n%')
)
SELECT * EXCLUDE (validated) FROM firsts ANTI JOIN purged USING (plant_id, ts) WHERE validated
