SELECT DISTINCT 'client' AS side, numero_personne_host AS record_id,
       raison_sociale, sigle, rc_and_ct, ice
FROM client_versions
WHERE categ = '3'
  AND numero_personne_host IN (
      SELECT numero_personne_host FROM recency_gate WHERE as_of = DATE '2024-12-31')
QUALIFY record_time = max(record_time) OVER (PARTITION BY numero_personne_host)
UNION ALL
SELECT 'registry', * FROM prepare_registry ANTI JOIN match_history USING (bilid)
