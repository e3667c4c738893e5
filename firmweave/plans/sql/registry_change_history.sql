WITH states AS (
    SELECT *, [denomination, sigle, rc, tribunal, ice] AS state
    FROM raw_registry
    WHERE bilid IS NOT NULL AND date_technique IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bilid, date_technique
        ORDER BY denomination NULLS FIRST, sigle NULLS FIRST, rc NULLS FIRST,
                 tribunal NULLS FIRST, ice NULLS FIRST) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY bilid ORDER BY date_technique)
)
SELECT bilid, (row_number() OVER by_date)::INT AS version_no, denomination, sigle, rc, tribunal, ice,
       date_technique AS valid_from, lead(date_technique) OVER by_date AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY bilid ORDER BY date_technique)
