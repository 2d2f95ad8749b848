WITH
    rated AS (
        SELECT
            department_key,
            CAST(date_trunc('month', received_date) AS DATE) AS received_month,
            CAST(q446 = 5 AS INTEGER) AS is_top,
            avg(CAST(q446 = 5 AS INTEGER)) OVER (PARTITION BY department_key) AS center
        FROM {survey_wide_table}
        WHERE q446 IS NOT NULL AND received_date IS NOT NULL AND department_key IS NOT NULL
    ),
    months AS (
        SELECT department_key, received_month, count(*) AS surveys, avg(is_top) AS share, center
        FROM rated
        GROUP BY ALL
    )
SELECT
    *,
    sqrt(center * (1 - center) / surveys) AS sigma,
    CASE
        WHEN abs(share - center) <= 3 * sigma + 1e-9 THEN 'none'
        WHEN share > center THEN 'high'
        ELSE 'low'
    END AS signal
FROM months
