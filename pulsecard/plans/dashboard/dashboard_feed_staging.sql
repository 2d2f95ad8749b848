WITH
    days AS (FROM calendar WHERE day_date BETWEEN '2018-01-01' AND '2020-01-31'),
    targets AS (FROM goals_staging)
FROM {feed_over_days}
