WITH
    cells AS (FROM {goal_cells}),
    targets AS (FROM {highest_goals} WHERE COLUMNS(*) IS NOT NULL)
SELECT fiscal_year, age_segment, domain, 'no_goal' AS gap, respondents
FROM cells ANTI JOIN targets USING (fiscal_year, age_segment, domain)
UNION ALL
SELECT fiscal_year, age_segment, domain, 'no_answers', 0
FROM targets ANTI JOIN cells USING (fiscal_year, age_segment, domain)
WHERE domain <> 'Overall Mean'
