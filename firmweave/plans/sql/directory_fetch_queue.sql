SELECT search_type, search_text,
       CASE WHEN count(page_id) = 0 THEN 'never' WHEN count(usable_at) = 0 THEN 'failed'
            ELSE 'stale' END AS reason,
       count(DISTINCT numero_personne_host) AS client_ids,
       count(DISTINCT page_id) AS requests,
       max(fetched_at) AS last_fetched_at
FROM route_lookup_key
LEFT JOIN (
    SELECT *, CASE WHEN http_status < 400 AND html IS NOT NULL THEN fetched_at END AS usable_at
    FROM directory_pages
) USING (search_type, search_text)
WHERE search_type IS NOT NULL
GROUP BY search_type, search_text
HAVING count(*) FILTER (usable_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00') = 0
