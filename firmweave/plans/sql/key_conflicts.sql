SELECT numero_personne_host, len(by_ice) AS ice_entries, len(by_rc) AS rc_entries,
       list_min(by_ice) AS ice_bilid, list_min(by_rc) AS rc_bilid
FROM (
    SELECT numero_personne_host,
           list(DISTINCT bilid) FILTER (key_type = 'ice') AS by_ice,
           list(DISTINCT bilid) FILTER (key_type = 'rc_and_ct') AS by_rc
    FROM key_sharing_pairs
    GROUP BY ALL
)
WHERE len(by_ice) > 0 AND len(by_rc) > 0 AND NOT list_has_any(by_ice, by_rc)
