WITH shared AS (
    SELECT numero_personne_host, bilid, min(key_type) AS key_type FROM key_sharing_pairs GROUP BY ALL
)
SELECT numero_personne_host, bilid, min(match_time) AS first_matched, name_dist AS jaccard_dist,
       CASE WHEN sim_name IS NULL THEN 'missing'
            WHEN key_type = 'ice' THEN 'ice'
            WHEN key_type = 'rc_and_ct' THEN 'rc'
            WHEN name_dist < 0.5 THEN 'name'
            ELSE 'broken' END AS verdict
FROM match_history
LEFT JOIN pair_similarities USING (numero_personne_host, bilid)
LEFT JOIN shared USING (numero_personne_host, bilid)
GROUP BY ALL
