WITH
    surveys AS (
        SELECT fiscal_year, received_month, age_segment, survey_id, avg(points) AS points
        FROM {survey_domain_scores}
        GROUP BY ALL
    ),
    overall AS (FROM {highest_goals} WHERE domain = 'Overall Mean')
SELECT
    fiscal_year, received_month, age_segment,
    count(*) AS respondents,
    avg(points) / 100 AS overall_mean,
    goal AS goal_overall
FROM surveys
LEFT JOIN overall USING (fiscal_year, age_segment)
GROUP BY ALL
