WITH
    runs AS (
        SELECT month, unnest([CAST(month AS DATE), last_day(month)]) AS run_date
        FROM generate_series(DATE '2019-07-01', DATE '2020-06-01', INTERVAL 1 MONTH)
            AS months (month)
    ),
    windows AS (
        SELECT
            run_date,
            'rolling' AS window_kind,
            CAST(month - INTERVAL 24 MONTH AS DATE) AS window_start,
            last_day(month) AS window_end
        FROM runs
        UNION ALL
        SELECT run_date, 'to_date', DATE '2018-07-01', run_date - 1 FROM runs
    )
SELECT
    windows.*,
    count(DISTINCT survey_id) AS respondents,
    count(*) FILTER (top_box = 1) AS top_box,
    count(*) FILTER (answered = 1) AS answered
FROM windows
LEFT JOIN (FROM {scored_responses} WHERE domain IS NOT NULL)
    ON received_date BETWEEN window_start AND window_end
GROUP BY ALL
