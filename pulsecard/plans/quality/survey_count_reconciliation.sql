WITH stages AS (
    SELECT received_date, survey_id, 'delivered' AS stage FROM responses
    UNION ALL
    SELECT received_date, survey_id, 'emergency' FROM responses WHERE service_code = 'ER'
    UNION ALL
    SELECT
        received_date, survey_id,
        unnest(['scored', if(accounts.account_key IS NULL, NULL, 'known')])
    FROM {scored_responses}
    LEFT JOIN accounts USING (account_key)
)
SELECT
    CAST(date_trunc('month', received_date) AS DATE) AS received_month,
    count(DISTINCT survey_id) FILTER (stage = 'delivered') AS delivered,
    count(DISTINCT survey_id) FILTER (stage = 'emergency') AS emergency,
    count(DISTINCT survey_id) FILTER (stage = 'scored') AS scored,
    count(DISTINCT survey_id) FILTER (stage = 'known') AS scored_with_account,
    scored - scored_with_account AS scored_without_account
FROM stages
GROUP BY received_month
