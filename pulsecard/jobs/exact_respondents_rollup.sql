-- The exact figures that the sketches estimate.
SELECT
    fiscal_year,
    home_department AS department_key,
    question_id,
    count(*) AS answer_rows,
    count(DISTINCT survey_id) AS respondents
FROM {numbered_responses}
JOIN calendar ON day_date = received_date
WHERE value IS NOT NULL AND question_id IS NOT NULL AND home_department IS NOT NULL
GROUP BY CUBE (fiscal_year, home_department, question_id)
HAVING count(*) > 0
