SELECT DISTINCT side, record_id, key_type, raw_value, key_value
FROM (
    SELECT side, record_id, unnest(['ice', 'rc_and_ct']) AS key_type,
           unnest([ice, rc_and_ct]) AS raw_value
    FROM prepared_records
)
JOIN key_values USING (raw_value)
