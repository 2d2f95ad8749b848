SELECT
    survey_id,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    count(*) AS rows_seen,
    count(DISTINCT question_id) FILTER (value IS NOT NULL) AS questions_answered,
    age_segment,
    first(rating ORDER BY loaded_at DESC, rating DESC)
        FILTER (question_id = 446 AND rating IS NOT NULL) AS overall_rating
FROM {numbered_responses}
JOIN {survey_age_segments} USING (survey_id)
GROUP BY survey_id, age_segment
