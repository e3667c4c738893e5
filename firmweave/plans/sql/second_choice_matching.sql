WITH RECURSIVE passes AS (
    SELECT numero_personne_host, bilid, score, jaccard_dist, 0 AS match_round, false AS won
    FROM score_candidates
    UNION ALL
    SELECT numero_personne_host, bilid, score, jaccard_dist, match_round + 1,
           picked AND row_number() OVER (
               PARTITION BY bilid, picked ORDER BY round(score, 9) DESC, numero_personne_host) = 1
    FROM (
        SELECT *, row_number() OVER (PARTITION BY numero_personne_host
                                     ORDER BY round(score, 9) DESC, jaccard_dist, bilid) = 1 AS picked
        FROM (
            SELECT * FROM passes
            QUALIFY NOT bool_or(won) OVER (PARTITION BY numero_personne_host)
                AND NOT bool_or(won) OVER (PARTITION BY bilid)
        )
    )
)
SELECT * EXCLUDE (won) FROM passes WHERE won
