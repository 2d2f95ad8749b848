WITH
    answers AS (
        SELECT * REPLACE (unnest(list_distinct([age_segment, 'All'])) AS age_segment)
        FROM {domain_answers}
    ),
    months AS (
        SELECT DISTINCT fiscal_year, department_key, age_segment, domain, received_month
        FROM answers
    ),
    counts AS (
        SELECT
            months.*,
            count(DISTINCT survey_id) AS respondents,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered
        FROM months
        JOIN answers USING (fiscal_year, age_segment, domain)
        WHERE answers.department_key IS NOT DISTINCT FROM months.department_key
            AND answers.received_month <= months.received_month
        GROUP BY ALL
    )
SELECT counts.*, {score} AS score, goal, score >= goal AS met
FROM counts
LEFT JOIN {highest_goals} USING (fiscal_year, age_segment, domain)
