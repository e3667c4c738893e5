WITH raw AS (
    SELECT 'client' AS side, count(*) AS raw_rows,
           count(*) - count(numero_personne_host) AS null_id_rows,
           count(*) - count(record_time) AS null_time_rows
    FROM raw_clients
    UNION ALL
    SELECT 'registry', count(*), count(*) - count(bilid), count(*) - count(date_technique)
    FROM raw_registry
), faults AS (
    SELECT side, record_id,
           count(*) OVER (PARTITION BY side, record_id) > 1 AS tied,
           coalesce(trim(ice, ' '), '') IN ('', 'null') AS no_ice,
           coalesce(trim(rc_and_ct, ' '), '') IN ('', 'null') AS no_rc,
           cleaned IS NULL AS no_name
    FROM prepared_records
    LEFT JOIN name_features USING (side, record_id, raison_sociale)
)
SELECT raw.*,
       count(record_id) AS prepared_rows,
       count(DISTINCT record_id) AS prepared_ids,
       count(DISTINCT record_id) FILTER (tied) AS tied_ids,
       count(*) FILTER (no_ice) AS no_ice_rows,
       count(*) FILTER (no_rc) AS no_rc_rows,
       count(*) FILTER (no_name) AS no_name_rows,
       count(*) FILTER (no_ice AND no_rc AND no_name) AS unmatchable_rows
FROM raw
LEFT JOIN faults USING (side)
GROUP BY ALL
