WITH options AS (
    SELECT side, record_id, unnest(['raison_sociale', 'sigle']) AS field,
           unnest([raison_sociale, sigle]) AS value
    FROM prepared_records
    UNION
    SELECT * FROM uncrowded_keys
), elected AS (
    SELECT cluster_side, cluster_id, field, value
    FROM options
    JOIN entity_clusters USING (side, record_id)
    WHERE value <> ''
    GROUP BY cluster_side, cluster_id, field, value
    QUALIFY row_number() OVER (PARTITION BY cluster_side, cluster_id, field
                               ORDER BY count(*) DESC, bool_or(side = 'registry') DESC, value) = 1
)
SELECT members.*,
       min(value) FILTER (field = 'raison_sociale') AS raison_sociale,
       min(value) FILTER (field = 'sigle') AS sigle,
       min(value) FILTER (field = 'rc_and_ct') AS rc_and_ct,
       min(value) FILTER (field = 'ice') AS ice
FROM (
    SELECT cluster_side, cluster_id, count(*) FILTER (side = 'client') AS client_ids,
           count(*) FILTER (side = 'registry') AS registry_ids
    FROM entity_clusters
    GROUP BY ALL
) members
LEFT JOIN elected USING (cluster_side, cluster_id)
GROUP BY ALL
