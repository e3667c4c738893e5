WITH links AS (SELECT * FROM key_sharing_pairs SEMI JOIN uncrowded_keys USING (key_type, key_value))
SELECT numero_personne_host, bilid, if(key_type = 'ice', 'ice', 'rc') AS stage,
       min(key_value) AS key_value
FROM links
WHERE key_type = 'ice'
   OR numero_personne_host NOT IN (SELECT numero_personne_host FROM links WHERE key_type = 'ice')
      AND bilid NOT IN (SELECT bilid FROM links WHERE key_type = 'ice')
GROUP BY ALL
