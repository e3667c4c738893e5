SELECT *, 'ice' AS stage FROM exact_match_ice
UNION ALL SELECT *, 'rc' FROM exact_match_rc
UNION ALL SELECT *, 'name' FROM fuzzy_match
