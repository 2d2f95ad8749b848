WITH candidates AS (FROM goals_staging)
FROM {corrected_candidates}
