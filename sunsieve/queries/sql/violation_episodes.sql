WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY plant_id, column_name ORDER BY ts)
        + INTERVAL 30 MINUTE AS opens
    FROM ${timed_violations}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY plant_id,
        column_name ORDER BY ts) AS episode
    FROM marked
)
SELECT plant_id, column_name, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS violations,
    count(DISTINCT reading_id) AS readings, count(*) FILTER (severity = 'error') AS errors
FROM numbered GROUP BY plant_id, column_name, episode
