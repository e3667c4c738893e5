SELECT numero_personne_host, bilid, jaccard_dist, rc_and_ct_client, rc_and_ct_registry,
       sigle_client, sigle_registry, ice_client, ice_registry, rs_client, rs_registry,
       0.45 * (1 - jaccard_dist) AS score_name,
       if(sim_rc > 0.65, 0.2 * sim_rc, 0) AS score_rc,
       if(sim_sigle > 0.65, 0.05 * sim_sigle, 0) AS score_sigle,
       if(sim_ice > 0.65, 0.3 * sim_ice, 0) AS score_ice,
       score_name + score_rc + score_sigle + score_ice AS score
FROM top_candidates
JOIN similar_names USING (numero_personne_host, bilid, jaccard_dist)
JOIN row_comparisons USING (numero_personne_host, bilid)
QUALIFY row_number() OVER (
    PARTITION BY numero_personne_host, bilid
    ORDER BY round(score, 9) DESC, rc_and_ct_client NULLS FIRST, rc_and_ct_registry NULLS FIRST,
             sigle_client NULLS FIRST, sigle_registry NULLS FIRST,
             ice_client NULLS FIRST, ice_registry NULLS FIRST, rs_client, rs_registry) = 1
