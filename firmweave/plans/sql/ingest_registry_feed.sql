SELECT file_name, line_no, fields[1]::BIGINT AS bilid, fields[2] AS denomination,
       fields[3] AS sigle, fields[4] AS rc, fields[5] AS tribunal, fields[6] AS ice,
       (fields[7] || '+00')::TIMESTAMPTZ AS date_technique
FROM judged_feed_lines
WHERE reason IS NULL
