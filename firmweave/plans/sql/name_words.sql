-- The words of each record's folded names, with their position.
SELECT side, record_id, raison_sociale, unnest(words) AS word,
       generate_subscripts(words, 1) AS position
FROM (
    SELECT DISTINCT side, record_id, raison_sociale,
           string_split_regex(folded, '[ \t\n\x0B\f\r]') AS words
    FROM prepared_records
    JOIN fold_accents USING (raison_sociale)
)
