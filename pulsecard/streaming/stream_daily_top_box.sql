WITH answers AS (
    SELECT DISTINCT received_date, home_department, survey_id, question_id, value, number
    FROM {numbered_responses}
    WHERE service_code = 'ER' AND in_scope AND question_id <> 326 AND received_date IS NOT NULL
)
SELECT
    received_date,
    home_department AS department_key,
    count(DISTINCT survey_id) AS respondents,
    count(*) FILTER (number = 5) AS top_box,
    count(value) AS answered
FROM answers
GROUP BY ALL
