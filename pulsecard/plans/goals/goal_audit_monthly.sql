SELECT DISTINCT
    event_type, fiscal_year, unit, age_segment, domain, goal_domain, month_num, month_name,
    goal, goal_overall
FROM {goal_audit_rows}
