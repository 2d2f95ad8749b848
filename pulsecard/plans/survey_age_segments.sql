SELECT
    survey_id,
    arg_max_null(text, value) FILTER (question_id = 326) AS age_text,
    arg_max_null(text_number, value) FILTER (question_id = 326) AS age,
    CASE age >= 18 WHEN true THEN 'Adult' WHEN false THEN 'Peds' END AS age_segment,
    count(DISTINCT value) FILTER (question_id = 326) AS age_answers
FROM {numbered_responses}
GROUP BY survey_id
