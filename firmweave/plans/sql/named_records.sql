SELECT * FROM prepared_records LEFT JOIN name_features USING (side, record_id, raison_sociale)
