SELECT plant_id, file_name, false AS is_new FROM ${ledger_names}
UNION
SELECT plant_id, trim(file_path, E' \t\n\x0b\f\r'), true
FROM ${file_verdicts} WHERE verdict = 'ACCEPTED'
