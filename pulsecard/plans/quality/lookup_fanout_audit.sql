WITH lookups AS (
    SELECT
        'question_attrs' AS lookup_name,
        question_id AS lookup_key,
        count(*) AS variants,
        (SELECT count(*) FROM responses WHERE responses.question_id = labels.question_id)
            AS response_rows
    FROM (SELECT DISTINCT question_id, domain, question_text FROM question_attrs) AS labels
    WHERE question_id IS NOT NULL
    GROUP BY question_id
    UNION ALL
    SELECT
        'locations',
        department_key,
        count(*),
        (
            SELECT count(*) FROM {numbered_responses}
            WHERE home_department = departments.department_key
        )
    FROM departments
    JOIN (SELECT DISTINCT * FROM locations) USING (department_id)
    GROUP BY department_key
)
SELECT *, response_rows * (variants - 1) AS extra_rows
FROM lookups
WHERE variants > 1
