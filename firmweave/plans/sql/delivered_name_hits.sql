-- Every accepted line with every client of a similar name: what an index search may find.
SELECT file_name, line_no, numero_personne_host, bilid, min(jaccard_dist) AS jaccard_dist
FROM ingest_registry_feed
JOIN delivered_name_matches ON name = lower(denomination)
GROUP BY ALL
