WITH
    months AS (
        SELECT
            department_key, domain, fiscal_year, received_month,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered
        FROM {domain_answers}
        WHERE department_key IS NOT NULL
        GROUP BY ALL
    ),
    misses AS (
        SELECT
            months.*,
            lag(received_month) OVER (PARTITION BY department_key, domain ORDER BY received_month)
                IS DISTINCT FROM received_month - INTERVAL 1 MONTH AS starts_run
        FROM months
        JOIN {highest_goals} USING (fiscal_year, domain)
        WHERE age_segment = 'All' AND {score} < goal
    ),
    runs AS (
        SELECT
            *,
            max(received_month) FILTER (starts_run)
                OVER (PARTITION BY department_key, domain ORDER BY received_month) AS first_month
        FROM misses
    )
SELECT
    department_key, domain, first_month,
    max(received_month) AS last_month,
    count(*)::INTEGER AS months,
    sum(top_box)::BIGINT AS top_box,
    sum(answered)::BIGINT AS answered
FROM runs
GROUP BY ALL
HAVING count(*) >= 2
