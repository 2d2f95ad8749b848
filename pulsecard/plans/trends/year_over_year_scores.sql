WITH
    counts AS (
        SELECT
            service_line, domain, received_month,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered
        FROM {domain_answers}
        GROUP BY ALL
    ),
    months AS (SELECT *, {score} AS score FROM counts),
    a_year_on AS (
        SELECT
            service_line, domain,
            CAST(received_month + INTERVAL 1 YEAR AS DATE) AS received_month,
            answered AS prior_answered,
            score AS prior_score
        FROM months
    )
SELECT *, CAST(score - prior_score AS DECIMAL(4, 3)) AS score_change
FROM months
LEFT JOIN a_year_on USING (service_line, domain, received_month)
