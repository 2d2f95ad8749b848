SELECT
    fiscal_year, question_id,
    count(*) AS surveys,
    count(*) - count(rating) AS skipped,
    CAST((2000 * skipped + surveys) // (2 * surveys) * 0.001 AS DECIMAL(4, 3)) AS skip_rate
FROM {survey_ratings}
JOIN calendar ON day_date = received_date
GROUP BY fiscal_year, question_id
