SELECT file_name, line_no, bilid, numero_personne_host, jaccard_dist
FROM ingest_registry_feed
JOIN delivered_name_matches ON name = lower(denomination)
WHERE numero_personne_host NOT IN (SELECT numero_personne_host FROM match_history)
QUALIFY row_number() OVER (
    PARTITION BY file_name, line_no ORDER BY jaccard_dist, numero_personne_host) = 1
