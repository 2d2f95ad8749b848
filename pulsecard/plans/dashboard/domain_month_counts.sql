SELECT
    fiscal_year, month_num, month_name, age_segment, goal_domain,
    sum(top_box)::BIGINT AS top_box,
    sum(answered)::BIGINT AS answered,
    count(*) AS n
FROM {domain_answers}
WHERE fiscal_year IN (2019, 2020)
GROUP BY ALL
