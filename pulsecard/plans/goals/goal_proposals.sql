WITH
    answers AS (
        SELECT * REPLACE (unnest(list_distinct([age_segment, 'All'])) AS age_segment)
        FROM {domain_answers}
        WHERE fiscal_year = 2020
    ),
    departments AS (
        SELECT
            fiscal_year, age_segment, domain, department_key,
            count(DISTINCT survey_id) AS respondents,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered
        FROM answers
        GROUP BY ALL
    ),
    cells AS (
        SELECT
            fiscal_year, age_segment, domain,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered,
            count(peer) AS ranked_departments,
            quantile_disc(peer, 0.75) AS benchmark
        FROM (
            SELECT *, if(respondents >= 5 AND department_key IS NOT NULL, {score}, NULL) AS peer
            FROM departments
        )
        GROUP BY ALL
    )
SELECT
    fiscal_year + 1 AS goal_year, age_segment, domain, score, goal AS current_goal,
    ranked_departments, benchmark,
    CAST(round((score + greatest(score, benchmark)) * 0.5, 3) AS DECIMAL(4, 3)) AS proposed_goal
FROM (SELECT *, {score} AS score FROM cells)
LEFT JOIN {highest_goals} USING (fiscal_year, age_segment, domain)
