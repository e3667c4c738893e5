WITH picked AS (
    SELECT numero_personne_host, bilid, stage, coalesce(s.name_dist, 1) AS distance
    FROM match_waterfall
    JOIN pair_similarities s USING (numero_personne_host, bilid)
    QUALIFY row_number() OVER (PARTITION BY numero_personne_host ORDER BY distance, bilid) = 1
)
SELECT numero_personne_host, bilid, stage, distance AS name_dist
FROM picked
QUALIFY row_number() OVER (PARTITION BY bilid ORDER BY distance, numero_personne_host) = 1
