-- Every answer row with the readings of it that the other definitions share.
SELECT
    *,
    left(value, 500) AS text,
    CASE WHEN regexp_full_match(left(value, 500), ' *[+-]?[0-9]{1,9} *')
        THEN CAST(trim(left(value, 500)) AS INTEGER) END AS text_number,
    CASE WHEN regexp_full_match(value, ' *[+-]?[0-9]{1,9} *')
        THEN CAST(trim(value) AS INTEGER) END AS number,
    CASE WHEN value IN ('1', '2', '3', '4', '5') THEN CAST(value AS INTEGER) END AS rating,
    CASE WHEN department_key = 0 THEN 378 ELSE department_key END AS home_department,
    CAST(date_trunc('month', received_date) AS DATE) AS received_month,
    question_id IN (
        -- The questions in scope of the dashboard.
        323, 324, 326, 327, 328, 329, 330, 332, 378, 379, 380, 382, 383,
        384, 385, 388, 389, 396, 397, 398, 399, 400, 401, 429, 431, 433,
        434, 435, 436, 437, 440, 441, 442, 446, 449, 450, 1212, 1213, 1214
    ) AS in_scope
FROM responses
