SELECT bigram,
       count(DISTINCT record_id) FILTER (side = 'client') AS client_ids,
       count(DISTINCT record_id) FILTER (side = 'registry') AS registry_ids,
       client_ids * registry_ids AS pair_load,
       ln(1 + (SELECT count(DISTINCT (side, record_id)) FROM name_features)
              / (client_ids + registry_ids)) AS weight
FROM name_bigrams
GROUP BY bigram
