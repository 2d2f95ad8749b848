-- The steps that all reports start with. A survey's questions are folded into a bitmap for each
-- value given, which removes repeats and shuffles a fraction of the rows.
namesakes AS (
    SELECT
        physician_key,
        min(physician_key) OVER (PARTITION BY physician_name, physician_dept, physician_division)
            AS shared_key
    FROM $physicians
    WHERE coalesce(physician_name, physician_dept, physician_division) IS NOT NULL
),
packed AS (
    SELECT
        survey_id, account_key, received_date, discharge_date, shared_key, department_key, value,
        $merged_bits
    FROM (
        SELECT
            survey_id, account_key, received_date, discharge_date, physician_key,
            $department AS department_key,
            left(value, $answer_width) AS value,
            $encoded_bits
        FROM $candidates
        WHERE $service
            AND question_id IN ($questions_in_scope)
            AND received_date >= first_day
            AND received_date <= last_day
    )
    LEFT JOIN namesakes USING (physician_key)
    GROUP BY ALL
),
ages AS (
    SELECT
        survey_id AS aged_survey,
        if(age_text RLIKE $whole_number, try_cast(age_text AS INT), NULL) AS age
    FROM (
        SELECT survey_id, max(left(value, $answer_width)) AS age_text
        FROM $responses
        WHERE question_id = $age_question AND value IS NOT NULL
        GROUP BY survey_id
    )
),
scored AS (
    SELECT
        packed.*, fiscal_year, year_num, quarter_name, month_num, month_name,
        CASE WHEN age < $adult_age THEN $child WHEN age >= $adult_age THEN $adult END
            AS own_segment,
        if(value RLIKE $whole_number, try_cast(value AS INT), NULL) AS number,
        if(number = $top_rating, 1, 0) AS top_box,
        if(value IS NULL, 0, 1) AS answered
    FROM packed
    -- Matching the complements lets adaptive execution split a survey of very many rows.
    LEFT JOIN ages ON ~survey_id = ~aged_survey
    JOIN $calendar ON day_date = received_date
),
labels AS (
    SELECT question_id, var_name, domain, question_text
    FROM $questions
    LEFT JOIN (SELECT DISTINCT question_id, domain, question_text FROM $question_attrs)
        USING (question_id)
    WHERE question_id IN ($questions_in_scope)
),
places AS (
    SELECT DISTINCT
        department_id, department_name, service_line_id,
        CASE
            WHEN service_line <> $unknown THEN service_line
            WHEN operational_service = $unit THEN $unit
            ELSE $other_line
        END AS line
    FROM $locations
),
targets AS (SELECT DISTINCT fiscal_year, age_segment, domain, goal FROM $goals)
