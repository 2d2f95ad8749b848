-- Every service's placed answers that belong to a domain.
SELECT *, CAST(date_trunc('month', received_date) AS DATE) AS received_month
FROM {scored_responses_by_department}
WHERE domain IS NOT NULL
