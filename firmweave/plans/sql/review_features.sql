SELECT numero_personne_host, bilid, is_match, reviewed_at, sim_name, sim_rc, sim_sigle, sim_ice
FROM pair_reviews
JOIN pair_similarities USING (numero_personne_host, bilid)
WHERE is_match IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY numero_personne_host, bilid ORDER BY reviewed_at DESC, review_id DESC) = 1
