-- The monthly summary for the including query's "days".
WITH counts AS (
    SELECT
        unit AS event_type, fiscal_year, year_num, month_num, month_name,
        service_line, department_id, department_name, unit,
        segment AS age_segment, goal_domain, question_text,
        sum(top_box)::BIGINT AS top_box,
        sum(answered)::BIGINT AS answered,
        count(DISTINCT survey_id) AS n
    FROM (SELECT *, unnest([age_segment, 'All']) AS segment FROM {domain_answers})
    WHERE received_date IN (SELECT day_date FROM days)
    GROUP BY ALL
)
SELECT counts.*, goal
FROM counts
LEFT JOIN (SELECT DISTINCT fiscal_year, age_segment, domain AS goal_domain, goal FROM goals)
    USING (fiscal_year, age_segment, goal_domain)
