-- DuckDB's edit distance counts bytes, so each character is first replaced by a one-byte stand-in.
WITH words AS (
    SELECT id, name, unnest(parts) AS word, generate_subscripts(parts, 1) AS position
    FROM (
        SELECT DISTINCT numero_personne_host AS id, raison_sociale AS name,
            string_split_regex(translate(raison_sociale,
            -- The accented letters, and below each the plain letter it folds to.
            'àáâãäåāăąçćčđèéêëēĕėęěìíîïĩīĭñńòóôõöōŏőšùúûüũūŭůÿýž',
            'aaaaaaaaacccdeeeeeeeeeiiiiiiinnoooooooosuuuuuuuuyyz'), '[ \t\n\x0B\f\r]') AS parts
        FROM scan_company_clients
    )
), sets AS (
    SELECT id, name, list_distinct([substr(kept, i, 2) FOR i IN range(1, length(kept))]) AS bigrams
    FROM (
        SELECT id, name,
               regexp_replace(string_agg(word, '' ORDER BY position), '[^a-z0-9]', '', 'g') AS kept
        FROM words ANTI JOIN stop_words USING (word)
        GROUP BY id, name
    )
), postings AS (
    SELECT id, name, len(bigrams) AS size, unnest(bigrams) AS bigram FROM sets
), alike AS (
    SELECT a.id AS client_a, b.id AS client_b, 1 - count(*) / (a.size + b.size - count(*)) AS distance
    FROM postings a
    JOIN postings b ON a.bigram = b.bigram AND a.id < b.id
    GROUP BY a.id, a.name, a.size, b.id, b.name, b.size
    HAVING distance < 0.5
), compared AS (
    SELECT alike.*,
           array_to_string([chr(i::INT) FOR i IN range(1, 128)], '') AS bytes,
           list_transform(
               [[a.rc_and_ct, b.rc_and_ct], [a.sigle, b.sigle], [a.ice, b.ice]],
               lambda v: CASE WHEN v[1] <> '' AND v[2] <> '' THEN
                   1 - levenshtein(translate(v[1], v[1] || v[2], bytes),
                                   translate(v[2], v[1] || v[2], bytes))
                       / greatest(length(v[1]), length(v[2])) ELSE 0 END) AS sims,
           [if(s > 0.65, s, 0) FOR s IN sims] AS counted
    FROM alike
    JOIN scan_company_clients a ON a.numero_personne_host = client_a
    JOIN scan_company_clients b ON b.numero_personne_host = client_b
)
SELECT client_a, client_b, min(distance) AS jaccard_dist,
       max(0.45 * (1 - distance) + 0.2 * counted[1] + 0.05 * counted[2] + 0.3 * counted[3]) AS score
FROM compared
GROUP BY ALL
HAVING round(score, 9) >= 0.5
