WITH RECURSIVE offered AS (
    SELECT {'side': side, 'record_id': record_id} AS node, key_value, 0 AS hops, cluster_size
    FROM uncrowded_keys
    JOIN entity_clusters USING (side, record_id)
    WHERE key_type = 'ice' AND key_value <> ''
    UNION
    SELECT b, key_value, hops + 1, cluster_size
    FROM offered
    JOIN record_links ON a = node
    WHERE hops < cluster_size
)
SELECT node.side AS side, node.record_id AS record_id, min(key_value) AS ice, hops,
       count(DISTINCT key_value) AS ice_options
FROM (SELECT * FROM offered QUALIFY hops = min(hops) OVER (PARTITION BY node))
WHERE hops > 0
GROUP BY ALL
