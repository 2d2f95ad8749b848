-- The feed for the including query's "days" and "targets". Outer joins make the padding here.
WITH
    goal_list AS (SELECT DISTINCT fiscal_year, age_segment, domain, goal FROM targets),
    answers AS (
        SELECT * EXCLUDE (fiscal_year)
        FROM {scored_responses}
        WHERE received_date IN (SELECT day_date FROM days)
    ),
    padded AS (
        SELECT
            answers.* REPLACE (
                unnest([age_segment, if(survey_id IS NULL, NULL, 'All')]) AS age_segment
            ),
            by_receipt.day_date AS event_date,
            by_receipt.fiscal_year,
            by_discharge.day_date AS event_date_discharge
        FROM answers
        FULL JOIN days AS by_discharge ON by_discharge.day_date = discharge_date
        FULL JOIN days AS by_receipt ON by_receipt.day_date = received_date
    )
SELECT
    'Emergency Department' AS event_type,
    survey_id, account_key, event_date, event_date_discharge, fiscal_year,
    question_id, var_name, question_text, domain, goal_domain, received_date, discharge_date,
    physician_name, physician_dept, physician_division, goal, goal_overall, unit,
    value, value_scaled, custom_question, top_box, answered, age_segment
FROM padded
LEFT JOIN goal_list USING (fiscal_year, age_segment, domain)
LEFT JOIN (
    SELECT fiscal_year, age_segment, goal AS goal_overall
    FROM goal_list
    WHERE domain = 'Overall Mean'
) USING (fiscal_year, age_segment)
