WITH lists AS (
    SELECT
        ARRAY(
            SELECT DISTINCT domain FROM raw_goals WHERE service = 'ED' ORDER BY domain NULLS FIRST
        ) AS planned,
        ARRAY(
            SELECT DISTINCT domain FROM goals WHERE service_code = 'ED'
            ORDER BY domain NULLS FIRST
        ) AS loaded
)
SELECT unnest(planned) AS raw_domain, unnest(loaded[:len(planned)]) AS loaded_domain
FROM lists
