SELECT numero_personne_host, bilid,
       if(jaccard_dist IS NULL, t.attempts_count, coalesce(t.attempts_count, 0) + 1) AS attempts_count,
       greatest(1 - jaccard_dist, coalesce(t.similarity_score, 0)) AS similarity_score,
       if(jaccard_dist IS NULL, t.last_attempt_date, TIMESTAMPTZ '2024-12-31 00:00:00+00')
           AS last_attempt_date,
       CASE WHEN numero_personne_host IN (SELECT numero_personne_host FROM match_waterfall)
                THEN 'matched'
            WHEN jaccard_dist IS NULL THEN 'unchanged'
            WHEN t.attempts_count IS NULL THEN 'new'
            ELSE 'retried' END AS change_kind
FROM match_trace t
FULL JOIN top_candidates USING (numero_personne_host, bilid)
