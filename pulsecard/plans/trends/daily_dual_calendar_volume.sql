WITH
    surveys AS (
        SELECT DISTINCT department_key, survey_id, received_date, discharge_date
        FROM {scored_responses_by_department}
        WHERE department_key IS NOT NULL AND received_date BETWEEN '2018-01-01' AND '2020-01-31'
    ),
    grid AS (
        SELECT department_key, unnest({dashboard_days}) AS day_date
        FROM (SELECT DISTINCT department_key FROM surveys)
    )
SELECT
    grid.*,
    fiscal_year,
    (
        SELECT count(DISTINCT survey_id) FROM surveys
        WHERE surveys.department_key = grid.department_key AND received_date = grid.day_date
    ) AS surveys_received,
    (
        SELECT count(DISTINCT survey_id) FROM surveys
        WHERE surveys.department_key = grid.department_key AND discharge_date = grid.day_date
    ) AS surveys_discharged
FROM grid
JOIN calendar USING (day_date)
