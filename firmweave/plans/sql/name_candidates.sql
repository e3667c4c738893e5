SELECT numero_personne_host, bilid, min(jaccard_dist) AS jaccard_dist
FROM similar_names
GROUP BY ALL
