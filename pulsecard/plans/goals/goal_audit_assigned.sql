SELECT DISTINCT fiscal_year, unit, age_segment, domain, goal_domain, goal, goal_overall
FROM {feed_with_area}
WHERE domain IS NOT NULL AND coalesce(goal, goal_overall) IS NOT NULL
