SELECT DISTINCT c.record_id AS numero_personne_host, r.record_id AS bilid, key_type, key_value
FROM normalize_keys c
JOIN normalize_keys r USING (key_type, key_value)
WHERE c.side = 'client' AND r.side = 'registry'
