WITH
    answers AS (FROM {scored_responses_by_department} WHERE domain IS NOT NULL),
    periods AS (
        SELECT
            * REPLACE (unnest([age_segment, 'All']) AS age_segment)
        FROM (
            SELECT
                *,
                unnest(['month', 'quarter', 'fiscal_year']) AS period_kind,
                unnest([
                    date_trunc('month', received_date)::DATE,
                    date_trunc('quarter', received_date)::DATE,
                    make_date(year(received_date) - (month(received_date) < 7)::INT, 7, 1)
                ]) AS period_start
            FROM answers
        )
    ),
    totals AS (
        SELECT
            period_kind, period_start, age_segment, service_line, domain,
            count(DISTINCT survey_id) AS respondents,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered
        FROM periods
        GROUP BY period_kind, period_start, age_segment, CUBE (service_line, domain)
    )
SELECT *, {score} AS score FROM totals
