WITH given AS (
    SELECT DISTINCT
        fiscal_year, age_segment, question_id, survey_id, value,
        list_position(['1', '2', '3', '4', '5'], value) AS rating
    FROM {segmented_answers}
    WHERE question_id <> 326
)
SELECT
    fiscal_year, age_segment, question_id,
    count(*) FILTER (rating = 1) AS rated_1,
    count(*) FILTER (rating = 2) AS rated_2,
    count(*) FILTER (rating = 3) AS rated_3,
    count(*) FILTER (rating = 4) AS rated_4,
    count(*) FILTER (rating = 5) AS rated_5,
    count(*) - count(value) AS unanswered,
    count(value) - count(rating) AS other_values,
    quantile_disc(rating, 0.5) AS median_rating
FROM given
GROUP BY ALL
