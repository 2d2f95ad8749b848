WITH
    ratings AS (FROM {survey_ratings} WHERE rating IS NOT NULL),
    asked AS (
        SELECT CAST(column_name[2:] AS BIGINT) AS question_id
        FROM (DESCRIBE FROM {survey_wide_table})
        WHERE regexp_full_match(column_name, 'q[0-9]+')
    ),
    wanted AS (
        SELECT a.question_id AS question_a, b.question_id AS question_b
        FROM asked AS a
        JOIN asked AS b ON a.question_id < b.question_id
    ),
    rated AS (
        SELECT
            a.question_id AS question_a, b.question_id AS question_b, a.rating AS x, b.rating AS y
        FROM ratings AS a
        JOIN ratings AS b USING (survey_id)
    )
SELECT
    wanted.*,
    count(x) AS surveys,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM wanted
LEFT JOIN rated USING (question_a, question_b)
GROUP BY ALL
