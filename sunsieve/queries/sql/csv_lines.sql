-- Every non-blank line of every CSV file, split into cells under the file's dialect.
WITH decoded AS (
    SELECT file_id, plant_id,
        coalesce(
            regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', ''),
            array_to_string(list_transform(
                regexp_extract_all(regexp_replace(hex(file_bytes), '^EFBBBF', ''), '..'),
                lambda byte: chr(('0x' || byte)::INT)), '')
        ) AS text
    FROM landing_files WHERE lower(file_path) LIKE '%.csv'
), split AS (
    SELECT file_id, plant_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split_regex(text, '\r?\n') AS lines FROM decoded)
), filled AS (
    SELECT * FROM split WHERE regexp_matches(line, '[^[:space:]]')
), headers AS (
    SELECT file_id, min(line_no) AS header_no, arg_min(line, line_no) AS header,
        if(len(string_split(header, ',')) > len(string_split(header, ';')), ',', ';') AS separator
    FROM filled GROUP BY file_id
)
SELECT file_id, plant_id, line_no, separator, line_no = header_no AS is_header,
    list_transform(
        if(separator = ',',
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
FROM filled JOIN headers USING (file_id)
