WITH runs AS (
    SELECT as_of, EXISTS (
        SELECT 1 FROM exclude_matched_records
        WHERE side = 'registry'
          AND date_trunc('month', make_timestamp(epoch_us(record_time))) = date_trunc('month', as_of)
    ) AS registry_is_recent
    FROM (VALUES (DATE '2024-12-31'), (DATE '2025-01-31')) days(as_of)
)
SELECT as_of, record_id AS numero_personne_host, registry_is_recent, count(*) AS raw_rows
FROM exclude_matched_records
JOIN runs ON side = 'client'
WHERE registry_is_recent
   OR NOT EXISTS (SELECT 1 FROM match_trace t WHERE t.numero_personne_host = record_id)
GROUP BY ALL
