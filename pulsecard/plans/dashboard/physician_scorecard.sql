WITH
    counts AS (
        SELECT
            fiscal_year, physician_dept, physician_division, physician_name,
            count(DISTINCT survey_id) AS respondents,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered
        FROM {scored_responses}
        WHERE domain = 'Doctors' AND physician_name IS NOT NULL
        GROUP BY ALL
    ),
    scores AS (SELECT *, {score} AS score FROM counts)
SELECT
    *,
    CASE WHEN respondents >= 5 AND score IS NOT NULL THEN (
        SELECT CAST(1 + count(*) AS INTEGER)
        FROM scores AS peer
        WHERE peer.fiscal_year = scores.fiscal_year
            AND peer.physician_dept IS NOT DISTINCT FROM scores.physician_dept
            AND peer.physician_division IS NOT DISTINCT FROM scores.physician_division
            AND peer.respondents >= 5
            AND peer.score > scores.score
    ) END AS division_rank
FROM scores
