-- Each survey's mean points per domain, over its clean ratings of standard questions.
SELECT
    fiscal_year, received_month, age_segment, domain, survey_id,
    count(*) AS ratings,
    avg(value_scaled) AS points
FROM {segmented_answers}
WHERE domain IS NOT NULL
    AND custom_question = 0
    AND question_id <> 326
    AND value IN ('1', '2', '3', '4', '5')
GROUP BY ALL
