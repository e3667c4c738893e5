WITH merged AS (SELECT * EXCLUDE (change_kind) FROM trace_changes WHERE change_kind <> 'matched')
SELECT * FROM merged
UNION ALL
SELECT * FROM match_trace WHERE NOT EXISTS (SELECT 1 FROM merged)
