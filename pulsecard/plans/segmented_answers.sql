-- The service's scored answers, each under its own age segment and under the total.
SELECT
    * REPLACE (unnest([age_segment, 'All']) AS age_segment),
    CAST(date_trunc('month', received_date) AS DATE) AS received_month
FROM {scored_responses}
