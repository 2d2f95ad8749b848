WITH staged AS (
    SELECT fiscal_year, age_segment, domain, max(goal) AS staged_goal
    FROM goals_staging
    GROUP BY ALL
)
SELECT
    fiscal_year, age_segment, domain, top_box, answered,
    {score} AS score,
    goal AS live_goal,
    staged_goal,
    CASE
        WHEN staged_goal > goal THEN 'raised'
        WHEN staged_goal < goal THEN 'lowered'
        WHEN staged_goal = goal THEN 'same'
        WHEN staged_goal IS NOT NULL THEN 'added'
        WHEN goal IS NOT NULL THEN 'removed'
        ELSE 'none'
    END AS goal_change,
    score >= goal AS met_live,
    score >= staged_goal AS met_staged
FROM {goal_cells}
LEFT JOIN {highest_goals} USING (fiscal_year, age_segment, domain)
LEFT JOIN staged USING (fiscal_year, age_segment, domain)
