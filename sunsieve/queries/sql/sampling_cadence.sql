WITH newest AS (
    SELECT plant_id, ts FROM raw_readings
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY ts DESC) <= 5000
), gaps AS (
    SELECT plant_id, count(*) OVER (PARTITION BY plant_id) AS taken,
        (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY plant_id ORDER BY ts) + 500000)
            // 1000000 AS gap_seconds
    FROM newest
), commonest AS (
    SELECT plant_id, taken, gap_seconds FROM gaps GROUP BY plant_id, taken, gap_seconds
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY count(gap_seconds) DESC,
        gap_seconds) = 1
)
SELECT plant_id, coalesce(taken, 0)::INT AS samples, gap_seconds,
    coalesce(if(gap_seconds >= 60, (gap_seconds + 30) // 60 || 'm', gap_seconds || 's'),
        'N/A') AS cadence
FROM plants LEFT JOIN commonest USING (plant_id)
