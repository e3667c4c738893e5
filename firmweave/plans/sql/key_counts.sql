SELECT key_type, key_value,
       count(DISTINCT record_id) FILTER (side = 'client') AS client_ids,
       count(DISTINCT record_id) FILTER (side = 'registry') AS registry_ids
FROM normalize_keys
GROUP BY ALL
