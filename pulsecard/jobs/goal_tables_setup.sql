WITH layouts (table_names, declarations) AS (
    VALUES
        (['goals', 'goals_staging'], [
            'service_code varchar(2)', 'fiscal_year int', 'service_line varchar(150)',
            'unit varchar(150)', 'department_id varchar(255)', 'department_name varchar(255)',
            'age_segment varchar(150)', 'domain varchar(150)', 'goal decimal(4,3)',
            'loaded_at timestamp_ntz'
        ]),
        (['goals_legacy'], [
            'service_code varchar(2)', 'goal_year int', 'age_segment varchar(150)',
            'domain varchar(150)', 'goal decimal(3,1)', 'loaded_at timestamp_ntz'
        ])
)
SELECT
    table_name,
    CAST(generate_subscripts(declarations, 1) AS INTEGER) AS column_position,
    split_part(unnest(declarations), ' ', 1) AS column_name,
    split_part(unnest(declarations), ' ', 2) AS column_type,
    CAST(0 AS BIGINT) AS row_count
FROM (SELECT unnest(table_names) AS table_name, declarations FROM layouts)
