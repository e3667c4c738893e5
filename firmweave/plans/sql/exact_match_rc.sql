SELECT * EXCLUDE (stage)
FROM equal_key_rows
WHERE stage = 'rc'
  AND numero_personne_host NOT IN (SELECT numero_personne_host FROM exact_match_ice)
  AND bilid NOT IN (SELECT bilid FROM exact_match_ice)
