-- The rows of the enclosing statement's "labels", with the column name of each label.
WITH spelled AS (
    SELECT *, regexp_replace(replace(replace(
        strip_accents(regexp_replace(lower(label), '\[[^\]]*\]', '', 'g')),
        '²', '2'), '³', '3'), '[°º]', 'deg', 'g') AS name
    FROM labels
), joined AS (
    SELECT * REPLACE (trim(regexp_replace(name, '[^a-z0-9]+', '_', 'g'), '_') AS name) FROM spelled
)
SELECT * EXCLUDE (name), CASE
        WHEN name = '' THEN 'col_raw_' || replace(label[:10], ' ', '')
        ELSE rtrim(left(if(regexp_matches(name, '^\d'), 'col_' || name, name), 63), '_')
    END AS column_name
FROM joined
