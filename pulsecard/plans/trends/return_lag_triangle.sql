WITH weeks AS (
    SELECT
        CAST(date_trunc('month', discharged) AS DATE) AS discharge_month,
        CAST(lag_days // 7 AS INTEGER) AS lag_weeks,
        count(*) AS surveys,
        CAST(sum(count(*)) OVER (PARTITION BY discharge_month ORDER BY lag_weeks) AS BIGINT)
            AS surveys_so_far,
        CAST(sum(count(*)) OVER (PARTITION BY discharge_month) AS BIGINT) AS total
    FROM {return_lags}
    GROUP BY discharge_month, lag_weeks
)
SELECT
    * EXCLUDE (total),
    CAST((2000 * surveys_so_far + total) // (2 * total) * 0.001 AS DECIMAL(4, 3)) AS share_so_far
FROM weeks
