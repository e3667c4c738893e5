SELECT DISTINCT bilid, raison_sociale, sigle, rc_and_ct, ice
FROM registry_versions
QUALIFY date_technique = max(date_technique) OVER (PARTITION BY bilid)
