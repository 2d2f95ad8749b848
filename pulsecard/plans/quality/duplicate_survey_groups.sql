WITH RECURSIVE
    mentions AS (
        SELECT survey_id, 'account ' || account_key AS visit FROM responses WHERE account_key <> -1
        UNION
        SELECT survey_id, patient_key || ' on ' || discharge_date
        FROM responses WHERE patient_key <> -1
    ),
    links AS (
        SELECT DISTINCT one.survey_id, another.survey_id AS neighbour
        FROM mentions AS one
        JOIN mentions AS another USING (visit)
    ),
    reached (survey_id, origin) AS (
        SELECT survey_id, survey_id FROM links
        UNION
        SELECT neighbour, origin FROM reached JOIN links USING (survey_id)
    )
SELECT survey_id, min(origin) AS group_id, count(*) AS group_size
FROM reached
GROUP BY ALL
HAVING count(*) > 1
