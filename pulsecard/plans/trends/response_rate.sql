WITH counts AS (
    SELECT
        if(department_key = 0, 378, department_key) AS department_key,
        CAST(date_trunc('month', discharge_date) AS DATE) AS discharge_month,
        count(*) AS visits,
        count(*) FILTER (account_key IN (SELECT account_key FROM responses WHERE value IS NOT NULL))
            AS responded
    FROM accounts
    GROUP BY 1, 2
)
SELECT *, CAST((2000 * responded + visits) // (2 * visits) * 0.001 AS DECIMAL(4, 3)) AS rate
FROM counts
