-- The steps of a run whose prepared records are given without the test accounts.
WITH steps (step_no, step) AS (
    VALUES (1, 'filter'), (2, 'ice'), (3, 'rc'), (4, 'name')
), ids AS (
    SELECT 'client' AS side, numero_personne_host AS record_id FROM prepare_clients
    UNION
    SELECT 'registry', bilid FROM prepare_registry
), matched AS (
    SELECT 'client' AS side, numero_personne_host AS record_id, stage AS step FROM match_waterfall
    UNION
    SELECT 'registry', bilid, stage FROM match_waterfall
    UNION
    SELECT side, record_id, 'filter' FROM ids ANTI JOIN prepared_records USING (side, record_id)
), last_steps AS (
    SELECT side, coalesce(step_no, 5) AS last_step
    FROM ids LEFT JOIN matched USING (side, record_id) LEFT JOIN steps USING (step)
)
SELECT step_no, step,
    (SELECT count(*) FROM last_steps WHERE side = 'client' AND last_step >= step_no) AS clients_in,
    (SELECT count(*) FROM last_steps WHERE side = 'registry' AND last_step >= step_no) AS entries_in,
    (SELECT count(*) FROM top_candidates WHERE step = 'name') AS candidate_pairs,
    (SELECT count(*) FROM match_waterfall WHERE stage = step) AS match_rows,
    (SELECT count(DISTINCT (numero_personne_host, bilid)) FROM match_waterfall WHERE stage = step)
        AS match_pairs,
    (SELECT count(*) FROM last_steps WHERE side = 'client' AND last_step > step_no) AS clients_left,
    (SELECT count(*) FROM last_steps WHERE side = 'registry' AND last_step > step_no) AS entries_left
FROM steps
