WITH surveys AS (
    SELECT patient_key, survey_id, max(discharge_date) AS discharge_date, max(rating) AS rating
    FROM {numbered_responses}
    JOIN patients USING (patient_key)
    WHERE service_code = 'ER'
        AND question_id = 446
        AND rating IS NOT NULL
        AND discharge_date IS NOT NULL
        AND patient_key <> -1
    GROUP BY ALL
)
SELECT
    *,
    lag(survey_id) OVER history AS previous_survey_id,
    lag(rating) OVER history AS previous_rating,
    CAST(discharge_date - lag(discharge_date) OVER history AS INTEGER) AS days_between,
    rating - lag(rating) OVER history AS rating_change
FROM surveys
WINDOW history AS (PARTITION BY patient_key ORDER BY discharge_date, survey_id)
QUALIFY previous_survey_id IS NOT NULL
