WITH
    listed (list_name, value) AS (
        SELECT 'responses.service_code', service_code FROM responses
        UNION ALL SELECT 'patients.sex', sex FROM patients
        UNION ALL SELECT 'physicians.physician_name', physician_name FROM physicians
        UNION ALL SELECT 'locations.service_line', service_line FROM locations
        UNION ALL SELECT 'question_attrs.domain', domain FROM question_attrs
        UNION ALL SELECT 'raw_goals.unit', unit FROM raw_goals
        UNION ALL SELECT 'raw_goals.domain', domain FROM raw_goals
        UNION ALL SELECT 'goals.age_segment', age_segment FROM goals
        UNION ALL SELECT 'goals.domain', domain FROM goals
        UNION ALL SELECT 'goals_staging.age_segment', age_segment FROM goals_staging
        UNION ALL SELECT 'goals_staging.domain', domain FROM goals_staging
    ),
    spelled AS (
        SELECT *, lower(rtrim(value, ' ')) AS label, count(*) AS uses FROM listed GROUP BY ALL
    )
SELECT
    list_name,
    label,
    (row_number() OVER (PARTITION BY list_name ORDER BY label NULLS FIRST))::INT AS label_position,
    first(value ORDER BY uses DESC, value) AS usual_spelling,
    count(*) AS spellings,
    sum(uses)::BIGINT AS row_count,
    (sum(uses) - max(uses))::BIGINT AS other_rows
FROM spelled
GROUP BY list_name, label
