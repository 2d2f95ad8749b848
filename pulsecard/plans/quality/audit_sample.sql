SELECT
    *,
    CAST(row_number() OVER (stratum ORDER BY sha256('audit:' || survey_id), survey_id) AS INTEGER)
        AS sample_rank,
    count(*) OVER stratum AS stratum_surveys
FROM (SELECT DISTINCT fiscal_year, department_key, survey_id FROM {scored_responses_by_department})
WINDOW stratum AS (PARTITION BY fiscal_year, department_key)
QUALIFY sample_rank <= 20
