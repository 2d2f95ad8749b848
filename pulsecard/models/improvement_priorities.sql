WITH ratings AS (FROM {survey_ratings} WHERE rating IS NOT NULL AND department_key IS NOT NULL)
SELECT
    item.department_key,
    item.question_id,
    count(*) AS surveys,
    avg(25 * (item.rating - 1)) AS mean_score,
    CASE WHEN min(item.rating) < max(item.rating) AND min(overall.rating) < max(overall.rating)
        THEN corr(item.rating, overall.rating) END AS correlation,
    (100 - mean_score) * correlation AS priority
FROM ratings AS item
JOIN ratings AS overall USING (survey_id)
WHERE overall.question_id = 446 AND item.question_id NOT IN (446, 449, 450)
GROUP BY item.department_key, item.question_id
