WITH
    targets AS (FROM goals),
    days AS (FROM calendar WHERE day_date BETWEEN '2018-02-01' AND '2020-02-29'),
    published (output_name, window_start, window_end, top_box, answered) AS (
        SELECT 'dashboard_feed', '2018-02-01', '2020-02-29', list(top_box), list(answered)
        FROM {feed_over_days}
        UNION ALL
        SELECT 'question_summary', '2018-02-01', '2020-02-29', list(top_box), list(answered)
        FROM {summary_over_days}
        WHERE fiscal_year IN (2019, 2020)
        UNION ALL
        SELECT 'response_summary', '2018-07-01', '2020-02-05', list(top_box), list(answered)
        FROM (
            WITH days AS (FROM calendar WHERE day_date BETWEEN '2018-07-01' AND '2020-02-05')
            FROM {summary_over_days}
        )
        WHERE fiscal_year >= 2019
    )
SELECT
    output_name,
    CAST(window_start AS DATE) AS window_start,
    CAST(window_end AS DATE) AS window_end,
    coalesce(len(top_box), 0) AS row_count,
    coalesce(list_sum(top_box), 0)::BIGINT AS top_box,
    coalesce(list_sum(answered), 0)::BIGINT AS answered
FROM published
