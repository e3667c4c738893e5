SELECT numero_personne_host, bilid, attempts_count, last_attempt_date,
       (client_time > last_attempt_date) IS TRUE AS client_touched,
       (entry_time > last_attempt_date) IS TRUE AS registry_touched,
       greatest(client_time, entry_time) AS newest_data
FROM match_trace
LEFT JOIN (SELECT numero_personne_host, max(record_time) AS client_time FROM raw_clients GROUP BY ALL)
    USING (numero_personne_host)
LEFT JOIN (SELECT bilid, max(date_technique) AS entry_time FROM raw_registry GROUP BY ALL)
    USING (bilid)
WHERE newest_data > last_attempt_date
  AND numero_personne_host NOT IN (SELECT numero_personne_host FROM match_history)
  AND bilid NOT IN (SELECT bilid FROM match_history)
