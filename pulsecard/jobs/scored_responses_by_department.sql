WITH placed AS (
    SELECT
        answer.*,
        coalesce(CAST(departments.department_id AS VARCHAR), 'Unknown') AS survey_department_id,
        survey_department_name, locations.department_id, department_name, service_line_id,
        coalesce(
            nullif(service_line, 'Unknown'), if(operational_service = unit, unit, 'Other')
        ) AS line,
        quarter_name, month_num, month_name, year_num
    FROM {labelled_responses} AS answer
    JOIN calendar ON day_date = received_date
    LEFT JOIN departments ON department_key = home_department
    LEFT JOIN locations ON locations.department_id = departments.department_id
)
SELECT DISTINCT
    survey_id, account_key, received_date, discharge_date, fiscal_year,
    physician_name, physician_dept, physician_division,
    home_department AS department_key, survey_department_id, survey_department_name,
    department_id, department_name,
    service_line_id, line AS survey_service_line, line AS service_line, unit, unit AS survey_unit,
    value, answered, domain, goal_domain, value_scaled, custom_question, top_box,
    var_name, question_id, question_text, age_segment,
    quarter_name, month_num, month_name, year_num
FROM placed
