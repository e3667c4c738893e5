WITH hits AS (
    SELECT numero_personne_host, record_id AS bilid, key_type, record_time
    FROM (
        SELECT *, unnest(['ice', 'rc_and_ct']) AS key_type, unnest([ice, rc_and_ct]) AS raw_value
        FROM client_versions
    )
    JOIN key_values USING (raw_value)
    JOIN normalize_keys USING (key_type, key_value)
    WHERE side = 'registry'
    QUALIFY key_type = min(key_type) OVER (PARTITION BY numero_personne_host, record_time)
)
SELECT numero_personne_host, bilid, if(key_type = 'ice', 'ice', 'rc') AS stage,
       min(record_time) AS first_seen, max(record_time) AS last_seen
FROM hits
GROUP BY ALL
