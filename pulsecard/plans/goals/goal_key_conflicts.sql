WITH
    entries AS (
        SELECT 'goals' AS goal_table, * FROM goals
        UNION ALL
        SELECT 'goals_staging', * FROM goals_staging
    ),
    repeated AS (
        SELECT
            goal_table, fiscal_year, age_segment, domain,
            count(*) AS goal_rows,
            count(DISTINCT goal) AS distinct_goals,
            min(goal) AS lowest_goal,
            max(goal) AS highest_goal
        FROM entries
        WHERE COLUMNS(['fiscal_year', 'age_segment', 'domain']) IS NOT NULL
        GROUP BY ALL
        HAVING count(*) > 1
    ),
    answers AS MATERIALIZED (FROM {scored_responses})
SELECT
    *,
    (
        SELECT count(*)
        FROM answers
        WHERE answers.fiscal_year = repeated.fiscal_year
            AND repeated.age_segment IN (answers.age_segment, 'All')
            AND repeated.domain IN (answers.domain, 'Overall Mean')
    ) AS answer_rows
FROM repeated
