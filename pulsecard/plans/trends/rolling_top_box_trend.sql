WITH
    surveys AS (
        SELECT
            service_line, domain, received_date, survey_id,
            sum(top_box) AS top_box,
            sum(answered) AS answered
        FROM {domain_answers}
        GROUP BY ALL
    ),
    grid AS (
        SELECT service_line, domain, unnest({dashboard_days}) AS day_date
        FROM (SELECT DISTINCT service_line, domain FROM surveys)
    ),
    counted_on AS (SELECT *, received_date + unnest(range(90))::INTEGER AS day_date FROM surveys),
    counts AS (
        SELECT
            grid.*,
            count(DISTINCT survey_id) AS respondents,
            coalesce(sum(top_box), 0)::BIGINT AS top_box,
            coalesce(sum(answered), 0)::BIGINT AS answered
        FROM grid
        LEFT JOIN counted_on USING (service_line, domain, day_date)
        GROUP BY ALL
    )
SELECT *, {score} AS score FROM counts
