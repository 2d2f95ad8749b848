WITH
    counts AS (
        SELECT
            fiscal_year, domain, department_key,
            count(DISTINCT survey_id) AS respondents,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered
        FROM {domain_answers}
        WHERE department_key IS NOT NULL
        GROUP BY ALL
    ),
    scores AS (SELECT *, {score} AS score FROM counts),
    peers AS (
        SELECT fiscal_year, domain, score AS peer_score
        FROM scores
        WHERE respondents >= 5 AND score IS NOT NULL
    )
SELECT
    fiscal_year, domain, department_key, respondents, score,
    count(peer_score) AS ranked_departments,
    avg(50 + 50 * sign(score - peer_score)) FILTER (respondents >= 5) AS percentile_rank
FROM scores
LEFT JOIN peers USING (fiscal_year, domain)
GROUP BY ALL
