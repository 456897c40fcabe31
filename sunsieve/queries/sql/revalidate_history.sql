WITH new_rules AS (${synced_rules}),
new_exclusions AS (SELECT *, stored_id AS exclusion_id FROM ${sync_exclusions})
FROM (
    WITH validation_rules AS (FROM new_rules), exclusions AS (FROM new_exclusions)
    SELECT reading_id, plant_id, ts, row_status AS old_status, raw_status AS new_status,
        violations, waived
    FROM ${reading_verdicts}
    WHERE row_status IN ('success', 'error') AND raw_status NOT IN (row_status, 'pending'))
