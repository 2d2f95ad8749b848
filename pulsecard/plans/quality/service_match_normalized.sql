WITH
    answers AS (
        SELECT
            * EXCLUDE (service_code, home_department, loaded_at),
            bool_or(service_code = 'ER') AS exact
        FROM {labelled_responses}
        WHERE lower(rtrim(service_code, ' ')) = 'er'
        GROUP BY ALL
    )
SELECT
    CAST(date_trunc('month', received_date) AS DATE) AS received_month,
    domain,
    count(DISTINCT survey_id) FILTER (exact) AS exact_respondents,
    count(*) FILTER (exact AND top_box = 1) AS exact_top_box,
    count(*) FILTER (exact AND answered = 1) AS exact_answered,
    CAST(
        (2000 * exact_top_box + exact_answered) // nullif(2 * exact_answered, 0) * 0.001
        AS DECIMAL(4, 3)
    ) AS exact_score,
    count(DISTINCT survey_id) AS normalized_respondents,
    count(*) FILTER (top_box = 1) AS normalized_top_box,
    count(*) FILTER (answered = 1) AS normalized_answered,
    CAST(
        (2000 * normalized_top_box + normalized_answered) // nullif(2 * normalized_answered, 0)
        * 0.001 AS DECIMAL(4, 3)
    ) AS normalized_score
FROM answers
GROUP BY received_month, domain
