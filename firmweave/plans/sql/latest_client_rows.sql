SELECT DISTINCT *
FROM raw_clients
WHERE numero_personne_host IS NOT NULL
QUALIFY record_time = max(record_time) OVER (PARTITION BY numero_personne_host)
