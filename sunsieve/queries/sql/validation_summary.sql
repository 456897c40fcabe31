SELECT plant_id, count(*) FILTER (verdict IN ('success', 'waived')) AS accepted_rows,
    count(*) FILTER (verdict = 'error') AS rejected_rows,
    count(*) FILTER (verdict = 'pending') AS unchecked_rows,
    sum(violations + waived)::BIGINT AS failed_checks,
    sum(waived)::BIGINT AS waived_checks, sum(violations)::BIGINT AS unwaived_checks
FROM ${validate_pending_readings} GROUP BY ALL
