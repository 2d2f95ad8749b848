WITH lists AS (
    SELECT
        ARRAY(
            SELECT DISTINCT domain FROM raw_goals WHERE service = 'ED' ORDER BY domain NULLS FIRST
        ) AS planned,
        ARRAY(
            SELECT DISTINCT domain FROM question_attrs WHERE service_code = 'PD'
            ORDER BY domain NULLS FIRST
        ) AS asked
)
SELECT unnest(planned[:len(asked)]) AS raw_domain, unnest(asked[:len(planned)]) AS question_domain
FROM lists
