WITH $scoring,
answers AS (
    SELECT *, explode(array(own_segment, $all_ages)) AS age_segment
    FROM (
        SELECT
            scored.*, physician_name, physician_dept, physician_division,
            if(day_date >= first_day AND day_date <= last_day, day_date, NULL) AS discharge_day,
            $unpacked_bits AS question_id
        FROM scored
        LEFT JOIN $physicians ON physician_key = shared_key
        LEFT JOIN $calendar ON day_date = discharge_date
    )
    JOIN labels USING (question_id)
),
occupied AS (
    SELECT posexplode(array(received_date, discharge_date)) AS (axis, day)
    FROM (
        SELECT *, $unpacked_bits AS question_id
        FROM (SELECT received_date, discharge_date, $merged_bits FROM packed GROUP BY ALL)
    )
    JOIN $questions USING (question_id)
    JOIN $calendar ON day_date = received_date
),
gaps AS (
    SELECT axis = 0 AS of_receipt, day, max(fiscal_year) AS fiscal_year
    FROM (
        SELECT explode(array(0, 1)) AS axis, day_date AS day, fiscal_year, false AS has_answers
        FROM $calendar
        WHERE day_date >= first_day AND day_date <= last_day
        UNION ALL
        SELECT axis, day, NULL, true FROM occupied
    )
    GROUP BY axis, day
    HAVING NOT bool_or(has_answers)
)
SELECT
    $unit AS event_type, survey_id, account_key,
    received_date AS event_date, discharge_day AS event_date_discharge, fiscal_year,
    question_id, var_name, question_text, domain, domain AS goal_domain,
    received_date, discharge_date, physician_name, physician_dept, physician_division,
    goal, goal_overall, $unit AS unit, value,
    $scaled_value AS value_scaled,
    if(question_id IN ($custom_questions), 1, 0) AS custom_question,
    top_box, answered, age_segment
FROM answers
LEFT JOIN targets USING (fiscal_year, age_segment, domain)
LEFT JOIN (
    SELECT fiscal_year, age_segment, goal AS goal_overall
    FROM targets
    WHERE domain = $overall_domain
) USING (fiscal_year, age_segment)
UNION ALL
-- Padding comes twice, like the answers: once for the single segments and once for the total.
SELECT
    $unit, NULL, NULL,
    if(of_receipt, day, NULL), if(of_receipt, NULL, day), if(of_receipt, fiscal_year, NULL),
    NULL, NULL, NULL, NULL, NULL,
    NULL, NULL, NULL, NULL, NULL,
    NULL, NULL, NULL, NULL,
    NULL,
    NULL,
    NULL, NULL, NULL
FROM (SELECT *, explode(array(1, 2)) FROM gaps)
