SELECT bilid, raison_sociale, sigle, rc_and_ct, ice, date_technique, bool_or(delivered) AS from_feed
FROM (
    SELECT *, false AS delivered FROM registry_versions
    UNION ALL
    SELECT bilid, lower(trim(denomination, ' ')), lower(trim(sigle, ' ')),
           lower(trim(rc, ' ') || trim(coalesce(code_ville, tribunal), ' ')),
           ice, date_technique, true
    FROM ingest_registry_feed
    LEFT JOIN cities ON ville = tribunal
)
GROUP BY bilid, raison_sociale, sigle, rc_and_ct, ice, date_technique
QUALIFY date_technique = max(date_technique) OVER (PARTITION BY bilid)
