-- Each cell after a line's first, with the value that it is stored as.
WITH cells AS (
    SELECT file_id, line_no, plant_id, generate_subscripts(cells, 1) - 1 AS sensor_pos,
        replace(trim(unnest(cells), E' \t\n\x0b\f\r'), ',', '.') AS cell
    FROM ${new_csv_rows}
), numbers AS (
    SELECT *, regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
        is_number AND coalesce(abs(try_cast(cell AS DECIMAL(38, 13))) > 9999999999999,
            true) AS clipped
    FROM cells WHERE sensor_pos > 0
)
SELECT *, CASE
        WHEN clipped THEN if(cell LIKE '-%', -9999999999999, 9999999999999)::DECIMAL(26, 13)
        WHEN is_number THEN try_cast(cell AS DECIMAL(26, 13))
    END AS value
FROM numbers
