SELECT *,
       CASE WHEN ice <> '' THEN 'ice' WHEN rc_and_ct <> '' THEN 'rc'
            WHEN raison_sociale <> '' THEN 'name' END AS search_type,
       coalesce(nullif(ice, ''), nullif(rc_and_ct, ''), nullif(raison_sociale, '')) AS search_text
FROM prepare_clients
