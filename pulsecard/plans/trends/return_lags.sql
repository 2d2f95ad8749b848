-- Each survey's days from discharge to receipt.
SELECT
    survey_id,
    max(home_department) AS department_key,
    max(discharge_date) AS discharged,
    max(received_date) - max(discharge_date) AS lag_days
FROM {numbered_responses}
GROUP BY survey_id
HAVING lag_days >= 0
