WITH
    answers AS (
        SELECT
            * EXCLUDE (service_code, home_department, loaded_at),
            CAST(date_trunc('month', received_date) AS DATE) AS received_month,
            min(loaded_at) AS first_loaded_at
        FROM {labelled_responses}
        WHERE service_code = 'ER' AND domain IS NOT NULL
        GROUP BY ALL
    ),
    at_close AS (
        SELECT
            received_month, domain,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered
        FROM answers
        WHERE first_loaded_at < received_month + INTERVAL 1 MONTH + INTERVAL 5 DAY
        GROUP BY ALL
    ),
    in_the_end AS (
        SELECT
            received_month, domain,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered
        FROM answers
        GROUP BY ALL
    )
SELECT
    received_month, domain,
    coalesce(early.top_box, 0) AS first_top_box,
    coalesce(early.answered, 0) AS first_answered,
    early.score AS first_score,
    late.top_box AS final_top_box,
    late.answered AS final_answered,
    late.score AS final_score
FROM (SELECT *, {score} AS score FROM in_the_end) AS late
LEFT JOIN (SELECT *, {score} AS score FROM at_close) AS early USING (received_month, domain)
