WITH
    comments AS (
        SELECT DISTINCT survey_id, q446, value
        FROM responses JOIN {survey_wide_table} AS survey USING (survey_id)
        WHERE question_id = 2001 AND value IS NOT NULL AND q446 IS NOT NULL
    ),
    stretches AS (
        SELECT survey_id, q446, unnest(regexp_extract_all(value, '[\pL\pM\pN ]+')) AS stretch
        FROM comments
    ),
    words AS (SELECT *, regexp_extract_all(lower(stretch), '[^ ]+') AS words FROM stretches),
    uses AS (
        SELECT survey_id, q446, unnest(words) AS phrase FROM words
        UNION
        SELECT survey_id, q446, unnest(words[:-2]) || ' ' || unnest(words[2:]) FROM words
    ),
    taken AS (SELECT DISTINCT survey_id, 25 * (q446 - 1) AS score FROM comments)
SELECT
    phrase,
    count(*) AS surveys,
    count(*) FILTER (q446 = 5) AS top_box,
    avg(25 * (q446 - 1)) AS mean_score,
    mean_score - ((SELECT sum(score) FROM taken) - sum(25 * (q446 - 1)))
        / nullif((SELECT count(*) FROM taken) - count(*), 0) AS score_gap
FROM uses
GROUP BY phrase
HAVING count(*) >= 5
