WITH ices AS (
    SELECT side, record_id, key_value AS ice, unnest(range(1, length(key_value) + 1)) AS i
    FROM normalize_keys
    WHERE key_type = 'ice' AND length(key_value) BETWEEN 14 AND 16
), edits AS (
    SELECT side, record_id, ice,
           unnest(['substitution', 'swap', 'extra', 'missing']) AS edit_kind,
           unnest(CASE side
               WHEN 'client' THEN [i || ':' || cut, swapped, cut, ice]
               ELSE [i || ':' || cut, ice, ice, cut] END) AS edited
    FROM (
        SELECT *, left(ice, i - 1) || substr(ice, i + 1) AS cut,
               left(ice, i - 1) || substr(ice, i + 1, 1) || ice[i] || substr(ice, i + 2) AS swapped
        FROM ices
    )
)
SELECT DISTINCT c.record_id AS numero_personne_host, r.record_id AS bilid,
       c.ice AS ice_client, r.ice AS ice_registry, edit_kind
FROM edits c
JOIN edits r USING (edit_kind, edited)
WHERE c.side = 'client' AND r.side = 'registry' AND c.ice <> r.ice
