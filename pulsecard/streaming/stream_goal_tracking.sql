WITH counts AS (
    SELECT
        fiscal_year, age_segment, domain,
        sum(top_box)::BIGINT AS top_box,
        sum(answered)::BIGINT AS answered
    FROM {segmented_answers}
    WHERE domain IS NOT NULL
    GROUP BY ALL
)
SELECT counts.*, {score} AS score, goal, score >= goal AS met
FROM counts
LEFT JOIN {highest_goals} USING (fiscal_year, age_segment, domain)
