-- Labels join after the shuffle. Finding their keys first keeps other cells out of it.
WITH candidates AS (
    SELECT answer.*
    FROM $responses AS answer
    JOIN (SELECT DISTINCT question_id AS asked, domain FROM $question_attrs) ON asked = question_id
    JOIN (SELECT DISTINCT department_key AS home, survey_department_name FROM $departments)
        ON home = $home_department
    WHERE domain = cell_domain AND survey_department_name = cell_department
),
$scoring,
placed AS (
    SELECT
        scored.*, physician_name, physician_dept, physician_division,
        coalesce(CAST(surveyed.department_id AS STRING), $unknown) AS survey_department_id,
        survey_department_name, places.department_id, department_name, service_line_id,
        coalesce(line, $other_line) AS service_line,
        $unpacked_bits AS question_id
    FROM scored
    LEFT JOIN $physicians ON physician_key = shared_key
    JOIN $departments AS surveyed ON surveyed.department_key = scored.department_key
    LEFT JOIN places ON places.department_id = surveyed.department_id
)
SELECT
    survey_id, account_key, received_date, discharge_date, fiscal_year,
    physician_name, physician_dept, physician_division,
    department_key, survey_department_id, survey_department_name, department_id, department_name,
    service_line_id, service_line AS survey_service_line, service_line,
    $unit AS unit, $unit AS survey_unit,
    value, answered, domain, domain AS goal_domain,
    $scaled_value AS value_scaled,
    if(question_id IN ($custom_questions), 1, 0) AS custom_question,
    top_box, var_name, question_id, question_text, own_segment AS age_segment,
    quarter_name, month_num, month_name, year_num
FROM placed
JOIN labels USING (question_id)
WHERE domain = cell_domain AND cell_segment IN (own_segment, $all_ages)
