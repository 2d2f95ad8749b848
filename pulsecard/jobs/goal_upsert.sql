WITH winners AS (
    SELECT fiscal_year, age_segment, domain, goal, loaded_at
    FROM goals_staging
    WHERE COLUMNS(['fiscal_year', 'age_segment', 'domain', 'goal']) IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY fiscal_year, age_segment, domain ORDER BY loaded_at DESC NULLS LAST, goal DESC
    )
)
SELECT *, 'updated' AS action FROM winners SEMI JOIN goals USING (fiscal_year, age_segment, domain)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN goals USING (fiscal_year, age_segment, domain)
UNION ALL
SELECT fiscal_year, age_segment, domain, goal, loaded_at, 'kept'
FROM goals ANTI JOIN winners USING (fiscal_year, age_segment, domain)
