WITH periods AS (FROM exclusions WHERE flag = 0 AND start_ts <= end_ts),
openings AS (
    SELECT DISTINCT plant_id, start_ts AS opening FROM periods p
    WHERE NOT EXISTS (
        SELECT 1 FROM periods o
        WHERE o.plant_id = p.plant_id AND o.start_ts < p.start_ts AND o.end_ts >= p.start_ts)
), merged AS (
    SELECT p.plant_id, opening, max(end_ts) AS closing, count(*) AS exclusion_count
    FROM periods p ASOF JOIN openings o ON p.plant_id = o.plant_id AND start_ts >= opening
    GROUP BY ALL
)
SELECT m.plant_id, opening AS start_ts, closing AS end_ts, exclusion_count,
    (epoch_us(closing) - epoch_us(opening)) // 1000000 AS duration_seconds,
    count(DISTINCT ts) AS covered_times
FROM merged m LEFT JOIN raw_readings r ON r.plant_id = m.plant_id AND ts BETWEEN opening AND closing
GROUP BY ALL
