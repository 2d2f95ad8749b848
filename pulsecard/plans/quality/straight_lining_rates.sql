WITH filled_in AS (
    SELECT fiscal_year, department_key, survey_id, count(DISTINCT rating) AS steps_used
    FROM {survey_ratings}
    JOIN calendar ON day_date = received_date
    GROUP BY ALL
    HAVING count(rating) >= 10
)
SELECT
    fiscal_year, department_key,
    count(*) AS surveys,
    count(*) FILTER (steps_used = 1) AS straight_lined,
    CAST((2000 * straight_lined + surveys) // (2 * surveys) * 0.001 AS DECIMAL(4, 3)) AS rate
FROM filled_in
GROUP BY fiscal_year, department_key
