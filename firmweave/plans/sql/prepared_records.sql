SELECT 'client' AS side, numero_personne_host AS record_id, raison_sociale, sigle, rc_and_ct, ice
FROM prepare_clients
UNION ALL
SELECT 'registry', * FROM prepare_registry
