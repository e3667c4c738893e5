-- Every dated client row, standardised.
SELECT numero_personne_host,
       lower(trim(raisoc1_nom, ' ') || trim(raisoc2_prenom, ' ')) AS raison_sociale,
       lower(trim(sigle, ' ')) AS sigle,
       lower(trim(no_rgcom, ' ') || trim(centr_imm, ' ')) AS rc_and_ct,
       ice, record_time, categ, raisoc1_nom, raisoc2_prenom
FROM attach_client_ice
WHERE numero_personne_host IS NOT NULL AND record_time IS NOT NULL
