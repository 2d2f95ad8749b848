SELECT
    service_code,
    CASE
        WHEN questions.question_id IS NULL THEN 'unknown_question'
        WHEN day_date IS NULL THEN 'unknown_received_date'
        WHEN NOT in_scope THEN 'out_of_scope'
        WHEN value IS NULL THEN 'unanswered'
        WHEN length(value) > 500 THEN 'too_long'
        WHEN number IS NULL THEN 'not_a_number'
        WHEN rating IS NULL AND answer.question_id <> 326 THEN 'off_scale'
        ELSE 'valid'
    END AS status,
    count(*) AS row_count,
    count(DISTINCT survey_id) AS surveys
FROM {numbered_responses} AS answer
LEFT JOIN questions ON questions.question_id = answer.question_id
LEFT JOIN calendar ON day_date = received_date
GROUP BY ALL
