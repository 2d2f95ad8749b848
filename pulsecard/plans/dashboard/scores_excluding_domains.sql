WITH counts AS (
    SELECT
        year_num, month_num, department_key,
        sum(top_box)::BIGINT AS top_box,
        sum(answered)::BIGINT AS answered,
        count(DISTINCT survey_id) AS respondents
    FROM {domain_answers}
    WHERE fiscal_year >= 2019 AND goal_domain NOT IN (
        -- The supplementary domains.
        'Access to Specialists',
        'Additional Questions About Your Care',
        'Between Visit Communication',
        'Health Promotion and Education',
        'Education About Medication',
        'Shared Decision Making',
        'Stewardship of Patient Resources'
    )
    GROUP BY ALL
)
SELECT *, {score} AS score FROM counts
