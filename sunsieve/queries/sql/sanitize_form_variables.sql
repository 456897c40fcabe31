WITH labels AS (
    SELECT plant_id, sheet_row, generate_subscripts(items, 1)::INT AS item_no,
        unnest(items) AS label
    FROM (
        SELECT *, [trim(item, E' \t\n\x0b\f\r') FOR item IN string_split(variables_text, ',')
            IF trim(item, E' \t\n\x0b\f\r') != ''] AS items
        FROM exclusion_forms)
)
FROM ${sanitized_labels}
