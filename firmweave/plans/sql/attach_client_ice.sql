SELECT c.*, i.ice, coalesce(i.ice_values, 0) AS ice_values
FROM raw_clients c
LEFT JOIN (
    SELECT numero_personne_host,
           min(valeur_identifiant) AS ice,
           count(DISTINCT valeur_identifiant) AS ice_values
    FROM client_identifiers
    WHERE code_type_identifiant = '09'
    GROUP BY ALL
) i USING (numero_personne_host)
