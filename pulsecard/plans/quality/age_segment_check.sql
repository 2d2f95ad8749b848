WITH surveys AS (
    SELECT survey_id, max(patient_key) AS patient_key, max(discharge_date) AS discharged
    FROM responses
    GROUP BY ALL
)
SELECT
    age_segment AS survey_segment,
    CASE
        WHEN discharged < birth_date THEN NULL
        WHEN discharged < birth_date + INTERVAL 18 YEAR THEN 'Peds'
        WHEN discharged >= birth_date + INTERVAL 18 YEAR THEN 'Adult'
    END AS record_segment,
    count(*) AS surveys
FROM surveys
JOIN {survey_age_segments} USING (survey_id)
LEFT JOIN patients USING (patient_key)
GROUP BY ALL
