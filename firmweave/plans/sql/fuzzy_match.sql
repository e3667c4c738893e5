SELECT numero_personne_host, bilid, score, jaccard_dist, rc_and_ct_client, rc_and_ct_registry,
       sigle_client, sigle_registry, ice_client, ice_registry, rs_client, rs_registry,
       TIMESTAMPTZ '2024-12-31 00:00:00+00' AS match_time
FROM score_candidates
SEMI JOIN best_per_client USING (numero_personne_host, bilid)
QUALIFY row_number() OVER (
    PARTITION BY bilid ORDER BY round(score, 9) DESC, numero_personne_host) = 1
