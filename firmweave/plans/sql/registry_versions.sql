-- Every dated registry row, standardised, once per code of its court.
SELECT bilid,
       lower(trim(denomination, ' ')) AS raison_sociale,
       lower(trim(sigle, ' ')) AS sigle,
       lower(trim(rc, ' ') || trim(coalesce(code_ville, tribunal), ' ')) AS rc_and_ct,
       ice, date_technique
FROM raw_registry
LEFT JOIN cities ON ville = tribunal
WHERE bilid IS NOT NULL AND date_technique IS NOT NULL
