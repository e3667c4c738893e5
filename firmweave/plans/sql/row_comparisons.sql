-- Name distance and field similarities of the rows of every pair of ids that some query compares.
-- DuckDB's edit distance counts bytes, so each character is first replaced by a one-byte stand-in.
WITH pairs AS (
    SELECT numero_personne_host, bilid FROM name_candidates
    UNION SELECT numero_personne_host, bilid FROM key_sharing_pairs
    UNION SELECT numero_personne_host, bilid FROM pair_reviews
    UNION SELECT numero_personne_host, bilid FROM match_history
), compared AS (
    SELECT pairs.*,
           c.rc_and_ct AS rc_and_ct_client, r.rc_and_ct AS rc_and_ct_registry,
           c.sigle AS sigle_client, r.sigle AS sigle_registry,
           c.ice AS ice_client, r.ice AS ice_registry,
           len(list_intersect(c.bigrams, r.bigrams)) AS in_both,
           1 - in_both / (c.bigram_count + r.bigram_count - in_both) AS name_dist,
           array_to_string([chr(i::INT) FOR i IN range(1, 128)], '') AS bytes,
           list_transform(
               [[c.rc_and_ct, r.rc_and_ct], [c.sigle, r.sigle], [c.ice, r.ice]],
               lambda v: CASE WHEN v[1] <> '' AND v[2] <> '' THEN
                   1 - levenshtein(translate(v[1], v[1] || v[2], bytes),
                                   translate(v[2], v[1] || v[2], bytes))
                       / greatest(length(v[1]), length(v[2])) ELSE 0 END) AS sims
    FROM pairs
    JOIN named_records c ON c.side = 'client' AND c.record_id = numero_personne_host
    JOIN named_records r ON r.side = 'registry' AND r.record_id = bilid
)
SELECT * EXCLUDE (in_both, bytes, sims), sims[1] AS sim_rc, sims[2] AS sim_sigle, sims[3] AS sim_ice
FROM compared
