SELECT numero_personne_host, bilid,
       CASE WHEN old_dist IS NULL THEN 'added' WHEN new_dist IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_dist, new_dist
FROM (SELECT numero_personne_host, bilid, jaccard_dist AS old_dist FROM name_candidates)
FULL JOIN (
    SELECT numero_personne_host, bilid, min(jaccard_dist) AS new_dist
    FROM registry_feed_upsert
    JOIN delivered_name_matches ON name = raison_sociale
    GROUP BY ALL
) USING (numero_personne_host, bilid)
WHERE old_dist IS DISTINCT FROM new_dist
