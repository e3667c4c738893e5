WITH RECURSIVE reachable AS (
    SELECT side, record_id, {'side': side, 'record_id': record_id} AS node FROM prepared_records
    UNION
    SELECT side, record_id, b FROM reachable JOIN record_links ON a = node
)
SELECT side, record_id, min(node).side AS cluster_side, min(node).record_id AS cluster_id,
       count(DISTINCT node) AS cluster_size
FROM reachable
GROUP BY side, record_id
