SELECT
    fiscal_year, age_segment, domain, answer_rows,
    goal AS exact_goal,
    (
        SELECT max(goals.goal)
        FROM goals
        WHERE goals.fiscal_year = cell.fiscal_year
            AND lower(rtrim(goals.age_segment, ' ')) = lower(rtrim(cell.age_segment, ' '))
            AND lower(rtrim(goals.domain, ' ')) = lower(rtrim(cell.domain, ' '))
    ) AS normalized_goal
FROM {goal_cells} AS cell
LEFT JOIN {highest_goals} USING (fiscal_year, age_segment, domain)
