SELECT * FROM goals_staging
