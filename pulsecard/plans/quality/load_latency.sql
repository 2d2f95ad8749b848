SELECT
    received_month,
    count(*) AS row_count,
    count(*) FILTER (days <= 1) AS within_a_day,
    count(*) FILTER (days <= 7) AS within_a_week,
    count(*) FILTER (days <= 30) AS within_30_days,
    max(days)::INTEGER AS longest_days
FROM (SELECT *, loaded_at::DATE - received_date AS days FROM {numbered_responses})
WHERE received_date IS NOT NULL
GROUP BY ALL
