SELECT *, client_ids * registry_ids AS id_pairs
FROM key_counts
WHERE client_ids > 1 OR registry_ids > 1
