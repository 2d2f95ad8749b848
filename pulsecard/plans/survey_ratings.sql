-- The wide table's cells as rows, the empty ones included.
SELECT survey_id, received_date, department_key, CAST(question[2:] AS BIGINT) AS question_id, rating
FROM {survey_wide_table}
UNPIVOT INCLUDE NULLS (rating FOR question IN (COLUMNS('^q[0-9]+$')))
