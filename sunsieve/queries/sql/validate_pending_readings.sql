SELECT reading_id, plant_id, ts, verdict, raw_status, violations, waived
FROM ${reading_verdicts} WHERE row_status = 'pending'
