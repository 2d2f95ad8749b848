-- The visits that were given an overall rating, with the highest one.
SELECT accounts.* REPLACE (if(department_key = 0, 378, department_key) AS department_key), rating
FROM accounts
JOIN (
    SELECT account_key, max(rating) AS rating
    FROM {numbered_responses}
    WHERE service_code = 'ER' AND question_id = 446 AND rating IS NOT NULL
    GROUP BY account_key
) USING (account_key)
