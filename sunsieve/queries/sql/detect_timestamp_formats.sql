SELECT file_id, plant_id, if(count(ts) > 0, ts_format, NULL) AS ts_format,
    count(ts) AS parsed_lines, count(*) - count(ts) AS failed_lines,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM ${line_times}
GROUP BY file_id, plant_id, preference, ts_format
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY count(ts) DESC, preference) = 1
