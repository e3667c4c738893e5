SELECT tribunal, count(*) AS raw_rows, count(DISTINCT bilid) AS entries,
       (SELECT min(trim(code_ville, ' ')) FROM cities
        WHERE lower(trim(ville, ' ')) = lower(trim(tribunal, ' '))) AS suggested_code
FROM raw_registry
WHERE tribunal IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cities WHERE ville = tribunal AND code_ville IS NOT NULL)
GROUP BY tribunal
