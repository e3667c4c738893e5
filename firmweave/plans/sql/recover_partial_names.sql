WITH lenient AS (
    SELECT DISTINCT numero_personne_host,
           CASE WHEN coalesce(raisoc1_nom, raisoc2_prenom) IS NOT NULL
                THEN lower(concat(trim(raisoc1_nom, ' '), trim(raisoc2_prenom, ' ')))
           END AS raison_sociale,
           sigle, rc_and_ct, ice
    FROM client_versions
    QUALIFY record_time = max(record_time) OVER (PARTITION BY numero_personne_host)
)
SELECT *, true AS recovered FROM (SELECT * FROM lenient EXCEPT SELECT * FROM prepare_clients)
UNION ALL
SELECT *, false FROM (SELECT * FROM lenient INTERSECT SELECT * FROM prepare_clients)
