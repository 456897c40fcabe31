WITH RECURSIVE links AS (
    SELECT plant_id, a.column_name AS one, b.column_name AS other
    FROM violation_log a JOIN violation_log b USING (plant_id, reading_id)
    GROUP BY ALL HAVING count(DISTINCT reading_id) >= 3
), reached(plant_id, column_name, member) AS (
    SELECT plant_id, column_name, column_name FROM violation_log
    UNION
    SELECT r.plant_id, column_name, other
    FROM reached r JOIN links l ON l.plant_id = r.plant_id AND one = member
)
SELECT plant_id, column_name, min(member) AS group_name, count(DISTINCT member) AS group_size
FROM reached GROUP BY ALL
