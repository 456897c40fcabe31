-- The violations logged on the reporting day.
FROM violation_log WHERE created_at::DATE = '2024-03-20'
