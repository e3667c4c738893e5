SELECT date_trunc('month', make_timestamp(epoch_us(date_technique)))::DATE AS month_start,
       count(*) AS records,
       count(DISTINCT bilid) AS entries,
       count(*) FILTER (trim(ice, ' ') NOT IN ('', 'null')) AS usable_ice,
       max(date_technique) AS newest
FROM (SELECT DISTINCT * FROM raw_registry WHERE date_technique IS NOT NULL)
GROUP BY ALL
