SELECT
    department_key,
    least(stay_minutes // 60, 8) AS stay_hours,
    count(*) AS visits,
    count(*) FILTER (rating = 5) AS top_box,
    avg(25 * (rating - 1)) AS mean_score,
    CAST((2000 * top_box + visits) // (2 * visits) * 0.001 AS DECIMAL(4, 3)) AS score
FROM {rated_visits}
WHERE stay_minutes > 0
GROUP BY department_key, stay_hours
