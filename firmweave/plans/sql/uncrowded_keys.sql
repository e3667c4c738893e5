SELECT DISTINCT side, record_id, key_type, key_value
FROM normalize_keys
JOIN key_counts USING (key_type, key_value)
WHERE client_ids <= 10 AND registry_ids <= 10
