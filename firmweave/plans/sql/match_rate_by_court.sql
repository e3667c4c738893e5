SELECT court, count(*) AS client_ids,
       count(*) FILTER (stage = 'ice') AS by_ice,
       count(*) FILTER (stage = 'rc') AS by_rc,
       count(*) FILTER (stage = 'name') AS by_name,
       count(*) FILTER (stage IS NULL) AS unmatched,
       count(stage) / count(*) AS match_rate
FROM (
    SELECT numero_personne_host, coalesce(min(nullif(lower(trim(centr_imm, ' ')), '')), '') AS court
    FROM latest_client_rows
    GROUP BY ALL
)
LEFT JOIN (SELECT DISTINCT numero_personne_host, stage FROM match_waterfall)
    USING (numero_personne_host)
GROUP BY court
