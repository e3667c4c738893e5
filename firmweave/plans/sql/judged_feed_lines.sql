-- Each distinct data line with its unquoted fields and the reason, if any, to reject it.
WITH split AS (
    SELECT DISTINCT file_name, line_no, line_text,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted
    FROM registry_feed
    WHERE line_no <> 1
)
SELECT file_name, line_no, line_text,
       list_transform(
           quoted, lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields,
       CASE WHEN len(quoted) <> 7 OR array_to_string(quoted, ',') <> line_text THEN 'shape'
            WHEN regexp_full_match(fields[1], '[0-9]{1,18}') IS NOT TRUE THEN 'id'
            WHEN (strftime(try_strptime(fields[7], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                  = fields[7]) IS NOT TRUE THEN 'date'
       END AS reason
FROM split
