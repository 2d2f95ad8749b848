WITH
    levels AS (
        SELECT *, unnest(['department', 'service_line', 'total']) AS rollup_level
        FROM {domain_answers}
    ),
    counts AS (
        SELECT
            fiscal_year, domain, rollup_level,
            if(rollup_level = 'total', NULL, service_line) AS service_line,
            if(rollup_level = 'department', department_key, NULL) AS department_key,
            count(DISTINCT survey_id) AS respondents,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered
        FROM levels
        GROUP BY ALL
    )
SELECT *, {score} AS score FROM counts
