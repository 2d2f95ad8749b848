-- The strictest live goal of each key.
SELECT fiscal_year, age_segment, domain, max(goal) AS goal
FROM goals
GROUP BY ALL
