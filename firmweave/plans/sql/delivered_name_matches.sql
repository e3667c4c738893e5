-- The clients similar to each name that the feed delivers or that the merged registry holds.
WITH delivered AS (
    SELECT lower(denomination) AS name FROM ingest_registry_feed
    UNION
    SELECT raison_sociale FROM registry_feed_upsert
), words AS (
    SELECT name, unnest(parts) AS word, generate_subscripts(parts, 1) AS position
    FROM (
        SELECT name, string_split_regex(translate(name,
            -- The accented letters, and below each the plain letter it folds to.
            'àáâãäåāăąçćčđèéêëēĕėęěìíîïĩīĭñńòóôõöōŏőšùúûüũūŭůÿýž',
            'aaaaaaaaacccdeeeeeeeeeiiiiiiinnoooooooosuuuuuuuuyyz'), '[ \t\n\x0B\f\r]') AS parts
        FROM delivered
    )
), sets AS (
    SELECT name, list_distinct([substr(kept, i, 2) FOR i IN range(1, length(kept))]) AS bigrams
    FROM (
        SELECT name, regexp_replace(string_agg(word, '' ORDER BY position), '[^a-z0-9]', '', 'g') kept
        FROM words ANTI JOIN stop_words USING (word)
        GROUP BY name
    )
)
SELECT name, record_id AS numero_personne_host,
       1 - count(*) / (min(size + bigram_count) - count(*)) AS jaccard_dist
FROM (SELECT name, len(bigrams) AS size, unnest(bigrams) AS bigram FROM sets)
JOIN name_bigrams USING (bigram)
WHERE side = 'client'
GROUP BY name, record_id, raison_sociale
HAVING jaccard_dist < 0.5
