WITH matched AS (SELECT * FROM exact_match_ice UNION ALL SELECT * FROM exact_match_rc)
SELECT *
FROM prepared_records
WHERE side = 'client' AND record_id NOT IN (SELECT numero_personne_host FROM matched)
   OR side = 'registry' AND record_id NOT IN (SELECT bilid FROM matched)
