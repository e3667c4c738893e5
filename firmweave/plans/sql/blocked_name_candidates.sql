SELECT *
FROM (
    SELECT p.*,
           coalesce(bool_or(c.cleaned[1] = r.cleaned[1]), false) AS same_initial,
           coalesce(bool_or(c.sigle = r.sigle AND c.sigle <> ''), false) AS same_sigle
    FROM name_candidates p
    JOIN named_records c ON c.side = 'client' AND c.record_id = numero_personne_host
    JOIN named_records r ON r.side = 'registry' AND r.record_id = bilid
    GROUP BY ALL
)
WHERE same_initial OR same_sigle
