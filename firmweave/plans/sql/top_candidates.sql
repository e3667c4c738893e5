SELECT *,
       (row_number() OVER (PARTITION BY numero_personne_host ORDER BY jaccard_dist, bilid))::INT
           AS candidate_rank
FROM name_candidates
WHERE numero_personne_host IN (SELECT record_id FROM match_remainder WHERE side = 'client')
  AND bilid IN (SELECT record_id FROM match_remainder WHERE side = 'registry')
QUALIFY candidate_rank <= 10
