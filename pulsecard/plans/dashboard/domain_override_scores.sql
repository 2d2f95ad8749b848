WITH
    overrides (question_id, own_domain) AS (VALUES (6, 'Cleanliness'), (7, 'Quietness')),
    answers AS (
        SELECT DISTINCT
            fiscal_year, answer.service_code, coalesce(own_domain, domain) AS goal_domain,
            survey_id, question_id, value, number
        FROM {numbered_responses} AS answer
        JOIN calendar ON day_date = received_date
        JOIN questions USING (question_id)
        LEFT JOIN question_attrs USING (question_id)
        LEFT JOIN overrides USING (question_id)
    ),
    counts AS (
        SELECT
            fiscal_year, service_code, goal_domain,
            count(*) FILTER (number = 5) AS top_box,
            count(value) AS answered
        FROM answers
        WHERE goal_domain IS NOT NULL
        GROUP BY ALL
    )
SELECT *, {score} AS score FROM counts
