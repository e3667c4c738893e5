SELECT *, count(*) OVER (PARTITION BY stratum) AS stratum_size,
       stratum_size / least(stratum_size, 50) AS sample_weight
FROM (
    SELECT DISTINCT numero_personne_host, bilid,
           CASE WHEN stage <> 'name' THEN stage WHEN round(score, 9) >= 0.5 THEN 'name_strong'
                ELSE 'name_weak' END AS stratum
    FROM match_waterfall ANTI JOIN pair_reviews USING (numero_personne_host, bilid)
)
QUALIFY row_number() OVER (
    PARTITION BY stratum ORDER BY sha256(numero_personne_host || ':' || bilid)) <= 50
