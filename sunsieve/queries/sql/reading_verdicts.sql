-- The verdict that every reading would get now, whatever its status.
WITH counted AS (
    SELECT reading_id, r.plant_id, r.ts, r.row_status,
        count(*) FILTER (NOT is_waived) AS violations, count(*) FILTER (is_waived) AS waived
    FROM raw_readings r LEFT JOIN ${judged_checks} j USING (reading_id) GROUP BY ALL
), judged AS (
    SELECT *, CASE
            WHEN plant_id NOT IN (SELECT plant_id FROM validation_rules WHERE is_active)
                THEN 'pending'
            WHEN violations > 0 THEN 'error'
            WHEN waived > 0 THEN 'waived'
            ELSE 'success'
        END AS verdict
    FROM counted
)
SELECT *, if(verdict = 'waived', 'success', verdict) AS raw_status FROM judged
