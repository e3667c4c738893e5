SELECT 'client' AS side, numero_personne_host AS record_id, raisoc1_nom AS raw_name, record_time
FROM raw_clients ANTI JOIN match_history USING (numero_personne_host)
UNION ALL
SELECT 'registry', bilid, denomination, date_technique
FROM raw_registry ANTI JOIN match_history USING (bilid)
