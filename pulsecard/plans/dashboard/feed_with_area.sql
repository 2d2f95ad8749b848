WITH
    days AS (FROM calendar WHERE day_date BETWEEN '2019-07-01' AND '2020-06-30'),
    targets AS (FROM goals_staging),
    tagged AS (
        SELECT *, CAST(10243026 AS BIGINT) AS department_id
        FROM {feed_over_days}
        WHERE survey_id IS NOT NULL
    )
SELECT area_id, area_name, tagged.*
FROM tagged
LEFT JOIN locations USING (department_id)
