SELECT numero_personne_host, bilid, score, jaccard_dist,
       (count(*) OVER (PARTITION BY numero_personne_host))::INT AS candidates
FROM score_candidates
QUALIFY row_number() OVER (
    PARTITION BY numero_personne_host ORDER BY round(score, 9) DESC, jaccard_dist, bilid) = 1
