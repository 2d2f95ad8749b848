WITH totals AS (
    SELECT
        received_date, domain, fiscal_year,
        count(*) AS answer_rows,
        count(*) FILTER (text_number = 5) AS top_box,
        count(value) AS answered,
        max(loaded_at) AS last_loaded_at
    FROM {numbered_responses}
    JOIN calendar ON day_date = received_date
    JOIN questions USING (question_id)
    JOIN (SELECT DISTINCT question_id, domain FROM question_attrs) USING (question_id)
    WHERE service_code = 'ER' AND in_scope AND received_date >= '2019-07-01' AND domain IS NOT NULL
    GROUP BY ALL
)
SELECT totals.*, goal
FROM totals
LEFT JOIN (FROM {highest_goals} WHERE age_segment = 'All') USING (fiscal_year, domain)
