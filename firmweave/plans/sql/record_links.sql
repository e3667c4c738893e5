-- Both directions of every link between two records.
WITH ids AS (
    SELECT DISTINCT {'side': side, 'record_id': record_id} AS node FROM prepared_records
), links AS (
    SELECT {'side': x.side, 'record_id': x.record_id} AS a,
           {'side': y.side, 'record_id': y.record_id} AS b
    FROM uncrowded_keys x
    JOIN uncrowded_keys y USING (key_type, key_value)
    UNION
    SELECT {'side': 'client', 'record_id': numero_personne_host} AS a,
           {'side': 'registry', 'record_id': bilid} AS b
    FROM match_history
    WHERE a IN (SELECT node FROM ids) AND b IN (SELECT node FROM ids)
)
SELECT a, b FROM links UNION SELECT b, a FROM links
