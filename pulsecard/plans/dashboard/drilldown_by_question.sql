SELECT
    fiscal_year, month_num, month_name, survey_department_name,
    domain, age_segment, var_name, question_text,
    sum(top_box)::BIGINT AS top_box,
    sum(answered)::BIGINT AS answered,
    count(*) AS n
FROM {drilldown_rows}
GROUP BY ALL
