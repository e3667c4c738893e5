SELECT DISTINCT numero_personne_host, raison_sociale, sigle, rc_and_ct, ice
FROM client_versions
WHERE categ = '3'
QUALIFY record_time = max(record_time) OVER (PARTITION BY numero_personne_host)
    AND NOT regexp_matches(raison_sociale, '(?s)specimen raison.socia2')
