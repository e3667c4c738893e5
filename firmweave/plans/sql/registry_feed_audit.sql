SELECT files.*,
       count(line_no) AS data_lines,
       count(line_no) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (reason = 'shape') AS bad_shape,
       count(*) FILTER (reason = 'id') AS bad_id,
       count(*) FILTER (reason = 'date') AS bad_date,
       count(DISTINCT bilid) FILTER (known IS NULL) AS new_entries
FROM (
    SELECT file_name, min(received_at) AS received_at,
           count(*) - count(DISTINCT line_no) AS repeated_rows
    FROM registry_feed
    GROUP BY ALL
) files
LEFT JOIN judged_feed_lines USING (file_name)
LEFT JOIN ingest_registry_feed USING (file_name, line_no)
LEFT JOIN (SELECT DISTINCT bilid, true AS known FROM raw_registry) USING (bilid)
GROUP BY ALL
