WITH
    keys AS (
        SELECT survey_id, max(account_key) AS account_key, max(patient_key) AS patient_key
        FROM responses
        WHERE service_code = 'ER'
        GROUP BY survey_id
    ),
    surveys AS (
        SELECT
            survey_id, received_date, wide.department_key, q446 AS overall_rating,
            keys.account_key, keys.patient_key, discharge_date, stay_minutes, birth_date, sex,
            if(discharge_date IS NULL, NULL, patients.patient_key) AS followed
        FROM {survey_wide_table} AS wide
        JOIN keys USING (survey_id)
        LEFT JOIN accounts ON accounts.account_key = nullif(keys.account_key, -1)
        LEFT JOIN patients ON patients.patient_key = nullif(keys.patient_key, -1)
    ),
    distances AS (
        SELECT surveys.*, other.discharge_date - surveys.discharge_date AS days
        FROM surveys LEFT JOIN accounts AS other ON other.patient_key = followed
    )
SELECT
    * EXCLUDE (followed, days),
    if(max(followed) IS NULL, NULL, count(*) FILTER (days BETWEEN -365 AND -1)) AS prior_visits,
    (min(days) FILTER (days > 0))::INT AS days_to_return
FROM distances
GROUP BY ALL
