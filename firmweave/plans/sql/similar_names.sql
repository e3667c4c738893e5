-- Every client name and registry name at a bigram distance below 0.5.
SELECT c.record_id AS numero_personne_host, r.record_id AS bilid,
       c.raison_sociale AS rs_client, r.raison_sociale AS rs_registry,
       1 - count(*) / (min(c.bigram_count + r.bigram_count) - count(*)) AS jaccard_dist
FROM name_bigrams c
JOIN name_bigrams r USING (bigram)
WHERE c.side = 'client' AND r.side = 'registry'
GROUP BY ALL
HAVING jaccard_dist < 0.5
