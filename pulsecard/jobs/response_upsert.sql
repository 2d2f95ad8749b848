SELECT *
FROM responses
WHERE question_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY survey_id, question_id
    ORDER BY
        loaded_at DESC, value DESC NULLS LAST, account_key DESC NULLS LAST,
        patient_key DESC NULLS LAST, service_code DESC NULLS LAST, received_date DESC NULLS LAST,
        discharge_date DESC NULLS LAST, department_key DESC NULLS LAST,
        physician_key DESC NULLS LAST
)
