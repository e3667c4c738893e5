SELECT id AS numero_personne_host,
       CASE WHEN names = 0 THEN 'no_name'
            WHEN id NOT IN (SELECT record_id FROM name_features WHERE side = 'client')
                THEN 'no_bigrams'
            WHEN id NOT IN (SELECT numero_personne_host FROM name_candidates) THEN 'no_similar_name'
            WHEN id NOT IN (SELECT numero_personne_host FROM top_candidates) THEN 'entries_taken'
            ELSE 'outbid' END AS reason,
       best.bilid AS best_bilid, best.score AS best_score, won.numero_personne_host AS winner_id
FROM (
    SELECT numero_personne_host AS id, count(raison_sociale) AS names
    FROM prepare_clients ANTI JOIN match_waterfall USING (numero_personne_host)
    GROUP BY ALL
)
LEFT JOIN best_per_client best ON best.numero_personne_host = id
LEFT JOIN fuzzy_match won ON won.bilid = best.bilid
