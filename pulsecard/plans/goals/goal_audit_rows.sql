SELECT
    event_type, feed.fiscal_year, unit, age_segment, domain, goal_domain, month_num, month_name,
    goal, goal_overall,
    feed.* EXCLUDE (
        event_type, fiscal_year, unit, age_segment, domain, goal_domain, goal, goal_overall
    )
FROM {dashboard_feed_staging} AS feed
JOIN calendar ON day_date = event_date
WHERE feed.fiscal_year = 2019 AND age_segment IS NOT NULL
