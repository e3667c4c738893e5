WITH total AS (SELECT count(DISTINCT (side, record_id)) AS n FROM name_words)
SELECT token,
       count(DISTINCT (side, record_id)) AS records,
       records / (SELECT n FROM total) AS share,
       token IN (SELECT word FROM stop_words) AS listed
FROM (SELECT side, record_id, regexp_replace(word, '[^a-z0-9]', '', 'g') AS token FROM name_words)
WHERE token <> ''
GROUP BY token
HAVING records * 100 >= (SELECT n FROM total)
