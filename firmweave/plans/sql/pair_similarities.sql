SELECT numero_personne_host, bilid, min(name_dist) AS name_dist,
       coalesce(1 - min(name_dist), 0) AS sim_name,
       max(sim_rc) AS sim_rc, max(sim_sigle) AS sim_sigle, max(sim_ice) AS sim_ice
FROM row_comparisons
GROUP BY ALL
