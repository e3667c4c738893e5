-- Every client row and registry row with an equal key, as a match, once per kind of key.
WITH keyed AS (
    SELECT *
    FROM (
        SELECT *, unnest(['ice', 'rc']) AS stage, unnest([ice, rc_and_ct]) AS raw_value
        FROM prepared_records
    )
    JOIN key_values USING (raw_value)
)
SELECT c.record_id AS numero_personne_host, r.record_id AS bilid,
       1::DOUBLE AS score, 0::DOUBLE AS jaccard_dist,
       c.rc_and_ct AS rc_and_ct_client, r.rc_and_ct AS rc_and_ct_registry,
       c.sigle AS sigle_client, r.sigle AS sigle_registry,
       c.ice AS ice_client, r.ice AS ice_registry,
       c.raison_sociale AS rs_client, r.raison_sociale AS rs_registry,
       TIMESTAMPTZ '2024-12-31 00:00:00+00' AS match_time, stage
FROM keyed c
JOIN keyed r USING (stage, key_value)
WHERE c.side = 'client' AND r.side = 'registry'
