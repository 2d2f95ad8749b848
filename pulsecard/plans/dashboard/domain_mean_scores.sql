SELECT
    received_month, age_segment, domain,
    count(*) AS respondents,
    sum(ratings)::BIGINT AS ratings,
    avg(points) AS mean_score
FROM {survey_domain_scores}
GROUP BY ALL
