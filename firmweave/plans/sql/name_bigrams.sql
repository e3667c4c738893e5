SELECT side, record_id, raison_sociale, bigram_count, unnest(bigrams) AS bigram FROM name_features
