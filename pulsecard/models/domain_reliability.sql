WITH
    ratings AS (
        SELECT domain, survey_id, question_id, max(value_scaled // 25 + 1) AS rating
        FROM {scored_responses}
        WHERE domain IS NOT NULL
            AND custom_question = 0
            AND question_id <> 326
            AND value IN ('1', '2', '3', '4', '5')
        GROUP BY ALL
    ),
    sizes AS (SELECT domain, count(DISTINCT question_id)::INTEGER AS k FROM ratings GROUP BY ALL),
    complete AS (
        FROM ratings JOIN sizes USING (domain)
        QUALIFY count(*) OVER (PARTITION BY domain, survey_id) = k
    ),
    items AS (
        SELECT domain, sum(spread) AS item_variance
        FROM (SELECT domain, var_samp(rating) AS spread FROM complete GROUP BY domain, question_id)
        GROUP BY ALL
    ),
    totals AS (
        SELECT domain, count(*) AS surveys, var_samp(total) AS total_variance
        FROM (SELECT domain, sum(rating) AS total FROM complete GROUP BY domain, survey_id)
        GROUP BY ALL
    )
SELECT
    domain,
    k AS question_count,
    coalesce(surveys, 0) AS complete_surveys,
    CASE WHEN k > 1 AND total_variance > 0
        THEN k / (k - 1) * (1 - item_variance / total_variance) END AS alpha
FROM sizes
LEFT JOIN items USING (domain)
LEFT JOIN totals USING (domain)
