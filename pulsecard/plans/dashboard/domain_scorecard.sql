WITH
    counts AS (
        SELECT
            unit AS event_type, fiscal_year, survey_unit, survey_service_line,
            survey_department_id, survey_department_name,
            unit, service_line_id, service_line, department_id, department_name,
            age_segment, goal_domain, month_num, month_name,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered,
            count(*) AS n
        FROM {domain_answers}
        WHERE fiscal_year IN (2019, 2020) AND fiscal_year IN (
            SELECT fiscal_year FROM calendar WHERE day_date BETWEEN '2018-01-01' AND '2020-01-31'
        )
        GROUP BY ALL
    ),
    entries AS (
        SELECT fiscal_year, age_segment, domain AS goal_domain, goal
        FROM (SELECT DISTINCT * EXCLUDE (service_code, loaded_at) FROM goals_staging)
    )
SELECT counts.* EXCLUDE (n), {score} AS score, n, goal
FROM counts
LEFT JOIN entries USING (fiscal_year, age_segment, goal_domain)
