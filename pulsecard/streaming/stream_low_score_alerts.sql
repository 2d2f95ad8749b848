WITH poor AS (
    SELECT survey_id, min(loaded_at) AS alert_at, question_id
    FROM {numbered_responses}
    WHERE service_code = 'ER' AND in_scope AND question_id <> 326 AND rating <= 2
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY survey_id) AS poor_questions
FROM poor
QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY alert_at, question_id) = 3
