SELECT plant_id, severity, column_name, count(*) AS violations,
    (row_number() OVER (PARTITION BY plant_id, severity ORDER BY count(*), column_name))::INT
        AS bar_no
FROM ${todays_violations} GROUP BY plant_id, severity, column_name
