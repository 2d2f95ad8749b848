SELECT DISTINCT * EXCLUDE (month_num, month_name)
FROM {goal_audit_monthly}
