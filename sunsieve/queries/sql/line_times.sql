-- The first cell of each data line, tried in each timestamp format.
WITH parts AS (
    SELECT file_id, line_no, plant_id, regexp_extract(
        trim(cells[1], E' \t\n\x0b\f\r'),
        '^([\d/-]+[ T])((?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)$',
        ['day', 'clock']) AS part
    FROM ${new_csv_rows}
)
SELECT file_id, line_no, plant_id, unnest([1, 2, 3]) AS preference,
    unnest(['iso', 'month_first', 'day_first']) AS ts_format,
    unnest([
        if(regexp_full_match(part.day, '\d{4}-\d\d-\d\d.'), try_cast(part.day[:10] AS DATE), NULL),
        if(regexp_full_match(part.day, '.*/\d{4} '), try_strptime(part.day, '%m/%d/%Y ')::DATE,
            NULL),
        if(regexp_full_match(part.day, '.*/\d{4} '), try_strptime(part.day, '%d/%m/%Y ')::DATE,
            NULL)
    ]) + try_cast(part.clock AS TIME) AS ts
FROM parts
