WITH
    dated_feed AS (
        WITH
            days AS (FROM calendar WHERE day_date BETWEEN '2019-07-01' AND '2019-12-29'),
            targets AS (FROM goals)
        FROM {feed_over_days}
    ),
    dated_summary AS (
        WITH days AS (FROM calendar WHERE day_date BETWEEN '2019-07-01' AND '2019-12-29')
        FROM {summary_over_days}
        WHERE fiscal_year >= 2019
    ),
    called AS (
        SELECT 1 AS call, * FROM {dashboard_feed}
        UNION ALL BY NAME SELECT 2 AS call, * FROM dated_feed
        UNION ALL BY NAME SELECT 3 AS call, * FROM {response_summary}
        UNION ALL BY NAME SELECT 4 AS call, * FROM dated_summary
    ),
    calls (call, report_name, window_start, window_end) AS (
        VALUES
            (1, 'dashboard_feed', DATE '2018-01-01', DATE '2020-01-31'),
            (2, 'dashboard_feed', DATE '2019-07-01', DATE '2019-12-29'),
            (3, 'response_summary', DATE '2018-07-01', DATE '2020-01-05'),
            (4, 'response_summary', DATE '2019-07-01', DATE '2019-12-29')
    )
SELECT
    report_name, window_start, window_end, fiscal_year, age_segment, goal_domain, goal,
    count(*) AS row_count,
    coalesce(sum(top_box), 0)::BIGINT AS top_box,
    coalesce(sum(answered), 0)::BIGINT AS answered
FROM called JOIN calls USING (call)
GROUP BY ALL
