WITH synced AS (${synced_rules}),
old AS (${failed_checks}),
new AS (WITH validation_rules AS (FROM synced) FROM ${failed_checks}),
checks AS (
    SELECT plant_id, column_pattern, rule_type, old.ts AS failed_before, new.ts AS fails_after
    FROM old FULL JOIN new USING (plant_id, column_pattern, rule_type, reading_id, sensor_pos)
)
SELECT plant_id, column_pattern, rule_type,
    count(failed_before) AS failures_before, count(fails_after) AS failures_after,
    count(fails_after) FILTER (failed_before IS NULL) AS newly_failing,
    count(failed_before) FILTER (fails_after IS NULL) AS newly_passing
FROM ${sync_rules} LEFT JOIN checks USING (plant_id, column_pattern, rule_type)
WHERE outcome != 'kept' GROUP BY ALL
