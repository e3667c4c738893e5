-- The normalised form of every usable key that any dated or prepared row holds.
SELECT DISTINCT raw_value,
       lower(regexp_replace(raw_value, '[ \t\n\x0B\f\r]', '', 'g')) AS key_value
FROM (
    SELECT unnest([ice, rc_and_ct]) AS raw_value FROM client_versions
    UNION
    SELECT unnest([ice, rc_and_ct]) FROM registry_versions
    UNION
    SELECT unnest([ice, rc_and_ct]) FROM prepared_records
)
WHERE trim(raw_value, ' ') NOT IN ('', 'null')
