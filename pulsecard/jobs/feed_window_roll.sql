SELECT
    CAST(date_trunc('month', event_date) AS DATE) AS event_month,
    CAST(date_trunc('month', event_date_discharge) AS DATE) AS discharge_month,
    age_segment,
    count(*) AS row_count,
    count(*) - count(survey_id) AS padding_rows,
    count(goal) AS rows_with_goal,
    count(*) FILTER (top_box = 1) AS top_box,
    count(*) FILTER (answered = 1) AS answered
FROM {dashboard_feed}
GROUP BY ALL
