WITH sunlit AS (
    SELECT *, expected_kwh AS w, (reading_date - DATE '1970-01-01') / 7 AS weeks
    FROM ${daily_performance_ratio} WHERE expected_kwh > 0
), centred AS (
    SELECT *, weeks - sum(w * weeks) OVER plant / sum(w) OVER plant AS x,
        performance_ratio - sum(energy_kwh) OVER plant / sum(w) OVER plant AS y
    FROM sunlit WINDOW plant AS (PARTITION BY plant_id)
), lines AS (
    SELECT plant_id, count(*) AS days, min(reading_date) AS first_date,
        max(reading_date) AS last_date, sum(energy_kwh) / sum(w) AS performance_ratio,
        CASE WHEN count(*) > 1 THEN sum(w * x * y) / sum(w * x * x) END AS weekly_change
    FROM centred GROUP BY plant_id
), errors AS (
    SELECT plant_id,
        sqrt(sum(w * pow(y - weekly_change * x, 2)) / (count(*) - 2) / sum(w * x * x))
            AS standard_error
    FROM centred JOIN lines USING (plant_id) WHERE days > 2 GROUP BY plant_id
)
SELECT *, weekly_change + 3 * standard_error * days / (days - 2) <= -0.001 AS is_falling
FROM lines LEFT JOIN errors USING (plant_id)
