-- The answer rows in scope, scored and labelled, before repeats are removed.
WITH labels AS (SELECT DISTINCT question_id, domain, question_text FROM question_attrs)
SELECT
    survey_id, account_key, received_date, discharge_date, fiscal_year,
    physician_name, physician_dept, physician_division,
    'Emergency Department' AS unit,
    text AS value,
    CAST(text IS NOT NULL AS INTEGER) AS answered,
    domain,
    domain AS goal_domain,
    if(question_id = 326, NULL, coalesce(25 * (rating - 1), text_number)) AS value_scaled,
    CAST(question_id IN (433, 435, 436, 437, 1212, 1213, 1214) AS INTEGER) AS custom_question,
    CAST(text_number IS NOT DISTINCT FROM 5 AS INTEGER) AS top_box,
    var_name, question_id, question_text, age_segment,
    service_code, home_department, loaded_at
FROM {numbered_responses} AS answer
JOIN {survey_age_segments} AS survey USING (survey_id)
JOIN calendar ON day_date = received_date
JOIN questions USING (question_id)
LEFT JOIN labels USING (question_id)
LEFT JOIN physicians USING (physician_key)
WHERE in_scope
