SELECT numero_personne_host, bilid,
       count(DISTINCT (record_time, date_technique)) AS meetings,
       min(greatest(record_time, date_technique)) AS linked_at
FROM (SELECT * FROM client_versions JOIN key_values ON raw_value = rc_and_ct)
JOIN (SELECT * FROM registry_versions JOIN key_values ON raw_value = rc_and_ct) USING (key_value)
WHERE abs(epoch_us(record_time) - epoch_us(date_technique)) <= 744 * 3600000000
GROUP BY ALL
