WITH judged AS (
    SELECT score, is_match
    FROM fuzzy_match
    LEFT JOIN review_features USING (numero_personne_host, bilid)
)
SELECT pct::INT AS min_score_pct, count(score) AS kept,
       count(*) FILTER (is_match) AS confirmed,
       count(*) FILTER (NOT is_match) AS refuted,
       confirmed / nullif(confirmed + refuted, 0) AS match_precision,
       confirmed / (SELECT nullif(count(*), 0) FROM judged WHERE is_match) AS true_retained
FROM range(20, 100, 5) thresholds(pct)
LEFT JOIN judged ON round(score, 9) >= pct / 100
GROUP BY pct
