SELECT stages.stage, count(m.stage) AS pairs,
       count(*) FILTER (is_match) AS confirmed,
       count(*) FILTER (NOT is_match) AS refuted,
       confirmed / nullif(confirmed + refuted, 0) AS match_precision,
       confirmed / (SELECT nullif(count(*), 0) FROM review_features WHERE is_match) AS match_recall
FROM (VALUES ('ice'), ('rc'), ('name'), ('all')) stages(stage)
LEFT JOIN (SELECT DISTINCT numero_personne_host, bilid, stage FROM match_waterfall) m
    ON stages.stage IN (m.stage, 'all')
LEFT JOIN review_features USING (numero_personne_host, bilid)
GROUP BY stages.stage
