SELECT
    survey_id, question_id,
    count(*) AS row_count,
    count(DISTINCT value) AS distinct_values,
    min(value) AS lowest_value,
    max(value) AS highest_value,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM responses
WHERE question_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT value) > 1
