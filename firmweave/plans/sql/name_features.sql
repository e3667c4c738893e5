SELECT *,
       list_sort(list_distinct([substr(cleaned, i, 2) FOR i IN range(1, length(cleaned))])) AS bigrams,
       len(bigrams)::INT AS bigram_count
FROM (
    SELECT side, record_id, raison_sociale,
           regexp_replace(string_agg(word, '' ORDER BY position), '[^a-z0-9]', '', 'g') AS cleaned
    FROM name_words ANTI JOIN stop_words USING (word)
    GROUP BY ALL
)
WHERE length(cleaned) >= 2
