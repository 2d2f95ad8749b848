SELECT period.window_start, period.window_end, feed.*
FROM
    (
        SELECT min(day_date) AS window_start, max(day_date) AS window_end
        FROM calendar
        WHERE fiscal_year IN (SELECT fiscal_year FROM {scored_responses})
        GROUP BY fiscal_year
    ) AS period,
    LATERAL (
        WITH
            days AS (FROM calendar WHERE day_date BETWEEN window_start AND window_end),
            targets AS (FROM goals)
        FROM {feed_over_days}
    ) AS feed
