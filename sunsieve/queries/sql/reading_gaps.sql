WITH gaps AS (
    SELECT plant_id, lag(ts) OVER (PARTITION BY plant_id ORDER BY ts) AS gap_start, ts AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start) + 500000) // 1000000 AS gap_seconds
    FROM (SELECT DISTINCT plant_id, ts FROM raw_readings) QUALIFY gap_start IS NOT NULL
), usual AS (
    SELECT plant_id, greatest(gap_seconds, 1) AS usual_seconds FROM gaps
    GROUP BY plant_id, gap_seconds
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY count(*) DESC, gap_seconds) = 1
)
SELECT *, floor(gap_seconds / usual_seconds + 0.5)::BIGINT - 1 AS missing_samples
FROM gaps JOIN usual USING (plant_id) WHERE gap_seconds > 1.5 * usual_seconds
