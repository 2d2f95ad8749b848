WITH $scoring,
placed AS (
    SELECT
        fiscal_year, year_num, month_num, month_name, coalesce(line, $other_line) AS service_line,
        places.department_id, department_name, own_segment, survey_id, top_box, answered, $bits
    FROM scored
    LEFT JOIN $departments AS surveyed USING (department_key)
    LEFT JOIN places ON places.department_id = surveyed.department_id
    WHERE fiscal_year >= $first_fiscal_year
),
-- A survey is one respondent of a label, which is counted at the first of its questions there.
ordered_labels AS (
    SELECT question_id, domain, question_text, $earlier_bits
    FROM (SELECT *, $encoded_bits FROM labels WHERE domain IS NOT NULL)
    WINDOW earlier AS (
        PARTITION BY domain, question_text ORDER BY question_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
counts AS (
    SELECT
        fiscal_year, year_num, month_num, month_name, service_line, department_id, department_name,
        own_segment, domain, question_text,
        sum(top_box) AS top_box,
        sum(answered) AS answered,
        count_if(is_survey AND $no_earlier_bits) AS n
    FROM (
        SELECT *, $unpacked_bits AS question_id
        FROM (
            SELECT false AS is_survey, * FROM placed
            UNION ALL
            SELECT
                true, fiscal_year, year_num, month_num, month_name, service_line,
                department_id, department_name, own_segment, survey_id, 0, 0, $merged_bits
            FROM placed
            GROUP BY ALL
        )
    )
    JOIN ordered_labels USING (question_id)
    GROUP BY ALL
),
segmented AS (
    SELECT
        fiscal_year, year_num, month_num, month_name, service_line, department_id, department_name,
        age_segment, domain, question_text,
        sum(top_box) AS top_box, sum(answered) AS answered, sum(n) AS n
    FROM (SELECT *, explode(array(own_segment, $all_ages)) AS age_segment FROM counts)
    GROUP BY ALL
)
SELECT
    $unit AS event_type, fiscal_year, year_num, month_num, month_name,
    service_line, department_id, department_name, $unit AS unit,
    age_segment, domain AS goal_domain, question_text, top_box, answered, n, goal
FROM segmented
LEFT JOIN targets USING (fiscal_year, age_segment, domain)
