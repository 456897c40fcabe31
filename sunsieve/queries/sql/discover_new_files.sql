SELECT file_id, plant_id, file_path, octet_length(file_bytes) AS size_bytes
FROM landing_files f
WHERE file_path NOT LIKE '%/%' AND lower(file_path) LIKE '%.csv' AND NOT EXISTS (
    SELECT 1 FROM ${ledger_names} l
    WHERE l.plant_id = f.plant_id AND l.file_name = trim(f.file_path, E' \t\n\x0b\f\r'))
