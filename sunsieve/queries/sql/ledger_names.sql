-- The distinct file names in the ledger.
SELECT DISTINCT plant_id, trim(regexp_extract(entry, '[^/\\]*$'), E' \t\n\x0b\f\r') AS file_name
FROM file_ledger
