SELECT m.*, version_no, denomination, rc, tribunal, ice, valid_from,
       (SELECT count(*) FROM registry_change_history later
        WHERE later.bilid = m.bilid AND later.valid_from > match_time) AS later_versions
FROM (SELECT DISTINCT numero_personne_host, bilid, match_time FROM match_history) m
LEFT JOIN registry_change_history v
  ON v.bilid = m.bilid AND valid_from <= match_time AND match_time < coalesce(valid_to, 'infinity')
